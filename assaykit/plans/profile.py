"""Profiling jobs over the assay table.

Each job is a function of ``(spark, data_dir)`` that reads the tables it needs from ``data_dir`` and returns a
DataFrame. Jobs that deliver side reports write them to the report folder (``report_dir`` argument or the
``spark.assaykit.reportDir`` setting) when one is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaykit.operators import cleaning, profiling
from assaykit.functions.columns import row_sum_and_std, with_prefix
from assaykit.operators.features import add_fragment_totals
from assaykit.plans.selection import materialize
from assaykit.session import report_dir, scratch_path
from assaykit.sources.reports import write_report
from assaykit.sources.tables import (
    COMPOUND_ID,
    KEY,
    TARGETS,
    descriptor_columns,
    read_applicability,
    read_compounds,
    read_raw_compounds,
)

LOG_TARGETS = tuple(f"log_{t}" for t in TARGETS)
PROFILE_TARGETS = TARGETS + LOG_TARGETS
SURFACE_BLOCKS = ("PEOE_VSA", "SlogP_VSA", "EState_VSA")


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-missing count of every stored column, with the table's row count."""
    return profiling.overview(read_raw_compounds(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Descriptive statistics (exact quartiles) of every numeric column before cleaning; written as the stats report."""
    raw = read_raw_compounds(spark, data_dir)
    names = [c for c in profiling.numeric_columns(raw) if c != COMPOUND_ID]
    stats = profiling.describe(raw, names)
    write_report(stats, report_dir(spark, report), "stats", "csv")
    return stats


def approximate_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``describe_columns`` with sketch-based quartiles (rank error ≤ 1e-5 n), for very large tables."""
    raw = read_raw_compounds(spark, data_dir)
    names = [c for c in profiling.numeric_columns(raw) if c != COMPOUND_ID]
    return profiling.describe(raw, names, approximate=True)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with NULL or NaN values, most gaps first."""
    return profiling.missing_report(read_raw_compounds(spark, data_dir))


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-cleaned rows, written once because several reports reuse them."""
    return materialize(cleaning.clean_for_profile(read_compounds(spark, data_dir)))


def target_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins of the raw and log targets after profile cleaning."""
    return profiling.histogram(profile_rows(spark, data_dir), PROFILE_TARGETS)


def target_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each profile target on a 200-point grid, with the histogram-overlay scaling."""
    return profiling.density(profile_rows(spark, data_dir), PROFILE_TARGETS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of IC50, CC50 and SI on complete rows."""
    return profiling.box_stats(cleaning.drop_incomplete_rows(read_compounds(spark, data_dir)), TARGETS)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements beyond the box-plot whiskers of IC50, CC50 or SI."""
    rows = cleaning.drop_incomplete_rows(read_compounds(spark, data_dir))
    return profiling.box_outliers(rows, profiling.box_stats(rows, TARGETS))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every pair of the six targets and the descriptors after profile cleaning."""
    rows = profile_rows(spark, data_dir)
    names = list(PROFILE_TARGETS) + descriptor_columns(rows.drop(*LOG_TARGETS))
    return profiling.correlation_matrix(rows, names)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each descriptor with each raw and log target after profile cleaning."""
    rows = profile_rows(spark, data_dir)
    return profiling.target_correlations(rows, PROFILE_TARGETS, descriptor_columns(rows.drop(*LOG_TARGETS)))


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten descriptors most correlated in absolute value with each raw and log target."""
    rows = profile_rows(spark, data_dir)
    features = descriptor_columns(rows.drop(*LOG_TARGETS))
    return profiling.top_correlated(profiling.target_correlations(rows, PROFILE_TARGETS, features), features)


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four classification labels of standard-cleaned rows (exact medians)."""
    return cleaning.target_labels(cleaning.clean_standard(read_compounds(spark, data_dir)))


def approximate_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four labels with sketch-based medians (rank error ≤ 1e-6 n), for very large tables."""
    return cleaning.target_labels(cleaning.clean_standard(read_compounds(spark, data_dir)), approximate=True)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the four labels of standard-cleaned rows."""
    return cleaning.class_balance(target_labels(spark, data_dir))


def applicability_with_index(table: DataFrame) -> DataFrame:
    """The lookup table with a leading 0-based row index in stored order (a fixed, nine-row table)."""
    w = Window.orderBy("__order")
    return (
        table.withColumn("__order", F.monotonically_increasing_id())
        .withColumn("index", (F.row_number().over(w) - 1).cast("bigint"))
        .select("index", *table.columns)
    )


def export_applicability_table(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Copy of the feature-applicability table with a row index, written as UTF-8 CSV with a header."""
    out = applicability_with_index(read_applicability(spark, data_dir))
    write_report(out, report_dir(spark, report), "applicability", "csv")
    return out


def fragment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement: overall, nitro, amine, aromatic and halogen fragment totals."""
    df = add_fragment_totals(read_compounds(spark, data_dir))
    return df.select(
        KEY,
        *[
            F.col(c).cast("bigint").alias(c)
            for c in ["fr_total", "fr_nitro_total", "fr_amine_total", "fr_aromatic_total", "fr_halogen_total"]
        ],
    )


def block_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measurement: sum and sample std across each surface-area descriptor block."""
    df = read_compounds(spark, data_dir)
    out = [F.col(KEY)]
    for prefix in SURFACE_BLOCKS:
        total, std = row_sum_and_std(with_prefix(df.columns, prefix))
        out += [total.alias(f"{prefix}_sum"), std.alias(f"{prefix}_std")]
    return df.select(*out)


def exploratory_profile(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """The whole exploratory profile; returns the stats report and writes the other tables as reports.

    Written tables: stats, applicability, overview, missing, histograms of the profile targets and of the raw
    targets on complete rows, box statistics, the target correlation matrix, the top-10 features per target and
    the class balance of the four labels on profile-cleaned rows.
    """
    folder = report_dir(spark, report)
    raw = read_raw_compounds(spark, data_dir)
    names = [c for c in profiling.numeric_columns(raw) if c != COMPOUND_ID]
    stats = profiling.describe(raw, names)
    write_report(stats, folder, "stats", "csv")
    write_report(applicability_with_index(read_applicability(spark, data_dir)), folder, "applicability", "csv")
    write_report(profiling.overview(raw), folder, "overview")
    write_report(profiling.missing_report(raw), folder, "missing")
    complete = cleaning.drop_incomplete_rows(read_compounds(spark, data_dir))
    write_report(profiling.histogram(complete, TARGETS), folder, "histograms_complete_rows")
    write_report(profiling.box_stats(complete, TARGETS), folder, "box_stats")
    rows = profile_rows(spark, data_dir)
    write_report(profiling.histogram(rows, PROFILE_TARGETS), folder, "histograms_profile_targets")
    write_report(profiling.correlation_matrix(rows, PROFILE_TARGETS), folder, "target_correlation_matrix")
    features = descriptor_columns(rows.drop(*LOG_TARGETS))
    top = profiling.top_correlated(profiling.target_correlations(rows, PROFILE_TARGETS, features), features)
    write_report(top, folder, "top_correlated_features")
    write_report(cleaning.class_balance(cleaning.target_labels(rows)), folder, "class_balance_profile")
    return stats


def workbook_cells(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Cells of the active sheet of every uploaded XLSX file; undecodable files are written to a quarantine report."""
    from assaykit.sources import workbooks
    from assaykit.sources.tables import read_workbook_files

    decoded = workbooks.decode_workbooks(read_workbook_files(spark, data_dir))
    path = scratch_path(spark, "workbook-cells")
    decoded.write.parquet(path)
    decoded = spark.read.parquet(path)
    write_report(workbooks.quarantine(decoded), report_dir(spark, report), "workbook_quarantine")
    return workbooks.workbook_cells(decoded)
