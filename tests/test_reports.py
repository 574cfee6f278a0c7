import os
import tempfile

from assaykit.plans import profile
from assaykit.session import state_dir


def test_reports_go_to_a_new_run_folder(spark, small_dir):
    base = tempfile.mkdtemp(prefix="reports-")
    profile.export_applicability_table(spark, small_dir, report=base)
    profile.export_applicability_table(spark, small_dir, report=base)
    runs = sorted(os.listdir(base))
    assert len(runs) == 2
    files = os.listdir(os.path.join(base, runs[0], "applicability"))
    csv = [f for f in files if f.endswith(".csv")]
    text = open(os.path.join(base, runs[0], "applicability", csv[0]), encoding="utf-8").read()
    assert text.splitlines()[0].startswith("index,descriptor_group")
    assert len(text.splitlines()) == 10


def test_reports_are_written_by_default_with_stray_spaces(spark, small_dir):
    shared = f"{state_dir(spark, 'reports')}"
    before = set(os.listdir(shared)) if os.path.isdir(shared) else set()
    expected = profile.export_applicability_table(spark, small_dir).toPandas()
    (run,) = set(os.listdir(shared)) - before
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    written = spark.read.options(**options).csv(os.path.join(shared, run, "applicability")).toPandas()
    cells = [c for c in expected.columns if c != "index"]
    assert written[cells].fillna("").values.tolist() == expected[cells].fillna("").values.tolist()
    assert any(v != v.strip() for v in expected[cells].fillna("").to_numpy().ravel())
