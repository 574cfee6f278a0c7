"""Bulk ingest of uploaded XLSX workbooks from a binary-file listing.

Each file is decoded inside a task (an XLSX file is a zip of XML parts; only the standard library is needed):
the workbook part names the sheets and the active tab, the relationships part maps sheets to their XML parts,
and the shared-strings part resolves text cells. The active sheet's non-empty cells become rows; numbers stay
exactly as written, error cells keep their code (such as ``#DIV/0!``). Files that cannot be decoded produce a
quarantine row with the reason instead of cells. Work is spread by file, so a listing of any size is decoded in
parallel and no file is ever read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_SCHEMA = "path string, row_number int, column_number int, value string, is_error boolean, reason string"


def _decoder():
    """The per-partition decoder, built as a closure so tasks receive it by value."""

    def run(batches):
        import io
        import re
        import zipfile
        import xml.etree.ElementTree as ET

        import pandas as pd

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        rel_ns = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        rid = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
        ref_re = re.compile(r"^([A-Z]+)([0-9]+)$")

        def column_index(letters: str) -> int:
            n = 0
            for ch in letters:
                n = n * 26 + (ord(ch) - 64)
            return n

        def text_of(node) -> str:
            return "".join(t.text or "" for t in node.iter(f"{main}t"))

        def decode(path: str, content: bytes) -> list[tuple]:
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                book = ET.fromstring(zf.read("xl/workbook.xml"))
                sheets = [s for s in book.iter(f"{main}sheet")]
                if not sheets:
                    raise ValueError("workbook has no sheets")
                active = 0
                view = next(book.iter(f"{main}workbookView"), None)
                if view is not None and view.get("activeTab"):
                    active = int(view.get("activeTab"))
                if not 0 <= active < len(sheets):
                    active = 0
                rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
                targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{rel_ns}Relationship")}
                target = targets[sheets[active].get(rid)]
                part = target.lstrip("/") if target.startswith("/") else "xl/" + target
                shared = []
                if "xl/sharedStrings.xml" in zf.namelist():
                    sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
                    shared = [text_of(si) for si in sst.iter(f"{main}si")]
                sheet = ET.fromstring(zf.read(part))
            out = []
            for c in sheet.iter(f"{main}c"):
                ref = c.get("r")
                m = ref_re.match(ref or "")
                if not m:
                    continue
                kind = c.get("t", "n")
                v = c.find(f"{main}v")
                if kind == "inlineStr":
                    node = c.find(f"{main}is")
                    value = text_of(node) if node is not None else None
                elif v is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                else:
                    value = v.text
                if value is None or value == "":
                    continue
                out.append((path, int(m.group(2)), column_index(m.group(1)), value, kind == "e", None))
            return out

        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows.extend(decode(path, bytes(content)))
                except Exception as exc:  # any undecodable file is quarantined with its reason
                    rows.append((path, None, None, None, None, f"{type(exc).__name__}: {exc}"[:500]))
            yield pd.DataFrame(rows, columns=["path", "row_number", "column_number", "value", "is_error", "reason"])

    return run


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cells of each file's active sheet, plus one quarantine row (``reason`` set) per undecodable file."""
    spread = files.select("path", "content").repartition(F.col("path"))
    return spread.mapInPandas(_decoder(), CELL_SCHEMA)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason")


def quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("path", "reason")


def cells_to_rows(cells: DataFrame, names: list[str]) -> DataFrame:
    """Turn decoded cells into table rows: row 1 is the header (a blank first header is the row position).

    Returns ``path``, ``position`` (the first cell of the row) and one string column per name in ``names``.
    """
    header = cells.where(F.col("row_number") == 1).select(
        "path", "column_number", F.col("value").alias("name")
    )
    body = cells.where(F.col("row_number") > 1)
    first = body.where(F.col("column_number") == 1).select("path", "row_number", F.col("value").alias("position"))
    named = body.join(header, ["path", "column_number"]).where(F.col("name").isin(names))
    wide = named.groupBy("path", "row_number").pivot("name", names).agg(F.first("value"))
    return first.join(wide, ["path", "row_number"], "left").withColumn("position", F.col("position").cast("double").cast("bigint"))
