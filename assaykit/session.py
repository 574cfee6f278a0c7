"""Session helpers: a tuned local session for development and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the wide assay table: AQE re-plans shuffles at run time, and whole-stage codegen
# stays on for the narrow projections even though the raw table has more than 100 columns.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Constraint propagation grows with (columns × predicates) and stalls the optimizer on the 214-column
    # table once gaps are dropped column by column; the filters it would infer are not needed.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Session settings the jobs over the wide assay table need whatever session they run in.
WIDE_TABLE_CONF = {"spark.sql.constraintPropagation.enabled": "false"}


def prepare_for_wide_tables(spark: SparkSession) -> None:
    """Apply ``WIDE_TABLE_CONF`` to the session (runtime SQL settings only)."""
    for key, value in WIDE_TABLE_CONF.items():
        spark.conf.set(key, value)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "assaykit") -> SparkSession:
    """Build (or reuse) a local session with the library's defaults.

    On a cluster, create the session with the cluster's own settings instead; the library reads only
    ``spark.checkpoint.dir`` from it.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("ASSAYKIT_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder under the system temp dir is created and registered. On a cluster
    the setting is required, since machines don't share their temp folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = tempfile.mkdtemp(prefix="assaykit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for tables written to cut lineage."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str) -> str:
    """A folder that a later application finds again: ``name`` under the configured ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or checkpoint_dir(spark)).rstrip('/')}/{name}"


def report_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Where a job run writes its side reports: a new ``run-…`` folder, so no earlier report is ever replaced.

    It lies under the explicit argument, else under ``spark.assaykit.reportDir``, else under ``reports`` in the shared
    checkpoint folder.
    """
    base = explicit or spark.conf.get("spark.assaykit.reportDir", None) or state_dir(spark, "reports")
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
