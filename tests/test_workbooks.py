"""Decoding of uploaded XLSX workbooks built in the test (made-up contents)."""

import io
import zipfile

from assaykit.sources import workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx(active_tab: int) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><bookViews><workbookView activeTab="{active_tab}"/></bookViews>'
            '<sheets><sheet name="notes" sheetId="1" r:id="rId1"/><sheet name="data" sheetId="2" r:id="rId2"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/>'
            "</Relationships>",
        )
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>IC50, mM</t></si><si><r><t>Заме</t></r><r><t>тки</t></r></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="s"><v>1</v></c></row></sheetData></worksheet>')
        zf.writestr(
            "xl/worksheets/sheet2.xml",
            f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="B1" t="s"><v>0</v></c></row>'
            '<row r="2"><c r="A2"><v>0</v></c><c r="B2"><v>1.2500</v></c><c r="AA2" t="e"><v>#DIV/0!</v></c></row>'
            "</sheetData></worksheet>",
        )
    return buf.getvalue()


def test_active_sheet_cells_and_quarantine(spark):
    good = xlsx(1)
    rows = [("file:/a.xlsx", good), ("file:/a_copy.xlsx", good), ("file:/notes.xlsx", xlsx(0)), ("file:/broken.xlsx", good[:100])]
    files = spark.createDataFrame(rows, "path string, content binary")
    decoded = workbooks.decode_workbooks(files)
    cells = workbooks.workbook_cells(decoded).toPandas()
    a = cells[cells.path == "file:/a.xlsx"].sort_values(["row_number", "column_number"])
    assert a[["row_number", "column_number", "value", "is_error"]].values.tolist() == [
        [1, 2, "IC50, mM", False],
        [2, 1, "0", False],
        [2, 2, "1.2500", False],
        [2, 27, "#DIV/0!", True],
    ]
    assert len(cells[cells.path == "file:/a_copy.xlsx"]) == 4
    assert cells[cells.path == "file:/notes.xlsx"].value.tolist() == ["Заметки"]
    bad = workbooks.quarantine(decoded).toPandas()
    assert bad.path.tolist() == ["file:/broken.xlsx"] and bad.reason.iloc[0]
