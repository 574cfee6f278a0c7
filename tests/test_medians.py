import random
from statistics import median

from assaykit.functions.medians import grouped_medians


def test_medians_of_unequal_groups(spark):
    random_ = random.Random(6)
    rows = [(random_.choice("aaaaaaaab"), random_.choice([random_.gauss(0, 1) * 10 ** random_.randrange(-6, 7), 0.0, 1.5, None]), float(k % 3)) for k in range(3000)]
    rows += [("one", -2.0, None), ("two", 1.0, 5.0), ("two", 4.0, 5.0), ("none", None, None)]
    found = {r["g"]: (r["x"], r["y"]) for r in grouped_medians(spark.createDataFrame(rows, "g string, x double, y double"), "g", ["x", "y"]).collect()}
    for group in {g for g, _, _ in rows} - {"none"}:
        columns = [[row[k] for row in rows if row[0] == group and row[k] is not None] for k in (1, 2)]
        assert found[group] == tuple(median(values) if values else None for values in columns)
    assert "none" not in found
