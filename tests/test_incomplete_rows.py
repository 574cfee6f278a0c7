"""Jobs that fit models return their columns, and no invented numbers, when no measurement is complete."""

import pytest
from pyspark.sql import functions as F

from assaykit.plans import models
from assaykit.sources.tables import read_compounds


@pytest.fixture(scope="module")
def incomplete_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("incomplete"))
    rows = spark.read.parquet(f"{small_dir}/compounds.parquet").withColumn("MolWt", F.lit(None).cast("double"))
    rows.write.parquet(f"{folder}/compounds.parquet")
    assert read_compounds(spark, folder).count() > 0
    return folder


@pytest.mark.parametrize("job", [models.ridge_fit, models.lasso_fit, models.elastic_net_fit, models.logistic_regression_fit])
def test_coefficients_are_null(spark, incomplete_dir, job):
    found = job(spark, incomplete_dir).collect()
    assert [r["term"] for r in found] == [*models.DESCRIPTORS, "intercept"]
    assert all(r["coefficient"] is None for r in found)
