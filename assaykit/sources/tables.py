"""Readers for the assay tables.

All numeric gaps become NULL on read: the floating NaN that spreadsheets and pandas exports use for "missing"
would otherwise propagate through Spark aggregates and sort above every number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from assaykit.session import prepare_for_wide_tables

KEY = "row_id"
COMPOUND_ID = "compound_id"
TARGETS = ("IC50", "CC50", "SI")

# Source headers of the two concentration columns and the short names used throughout.
CONCENTRATION_RENAMES = {
    "ic50_mm": "IC50",
    "cc50_mm": "CC50",
    "IC50, mM": "IC50",
    "CC50, mM": "CC50",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float/double column, in one projection."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(f"`{c}`"), F.lit(None).cast("double")) for c in floats})


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that are present; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_compounds(df: DataFrame) -> DataFrame:
    """Short target names, NULL for NaN, and a canonical compound id (trimmed, upper case)."""
    df = rename_columns(df, CONCENTRATION_RENAMES)
    df = nan_to_null(df)
    if COMPOUND_ID in df.columns:
        df = df.withColumn(COMPOUND_ID, F.upper(F.trim(F.col(COMPOUND_ID))))
    return df


def read_raw_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assay table exactly as stored, with only the two concentration columns renamed."""
    prepare_for_wide_tables(spark)
    return rename_columns(spark.read.parquet(table_path(data_dir, "compounds")), CONCENTRATION_RENAMES)


def read_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assay table, normalised: one row per measurement, repeated rows kept."""
    prepare_for_wide_tables(spark)
    return normalize_compounds(spark.read.parquet(table_path(data_dir, "compounds")))


def numeric_table(df: DataFrame) -> DataFrame:
    """The numeric part of the assay table: the key, the targets and the descriptors (no compound id)."""
    return df.drop(COMPOUND_ID) if COMPOUND_ID in df.columns else df


def descriptor_columns(df: DataFrame) -> list[str]:
    """Descriptor names in stored order: everything but the key, the compound id and the targets."""
    skip = {KEY, COMPOUND_ID, *TARGETS}
    return [c for c in df.columns if c not in skip]


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored hold-out rows, one row per model output (copies of a prediction_id may repeat)."""
    return spark.read.parquet(table_path(data_dir, "holdout_predictions"))


def read_applicability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The descriptor-group × task applicability lookup table."""
    return spark.read.parquet(table_path(data_dir, "feature_applicability"))


def read_workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded spreadsheet files, as a binary-file listing (path, modificationTime, length, content)."""
    return spark.read.parquet(table_path(data_dir, "workbooks"))
