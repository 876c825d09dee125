"""Session construction and the storage locations a job writes to.

Jobs never invent machine-local folders. Outputs go under the folder named
by ``spark.orderlens.output.dir`` or, when that is unset, the session's
warehouse directory; lineage is cut with ``DataFrame.checkpoint()`` into the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.orderlens.output.dir"
JDBC_URL_CONF = "spark.orderlens.jdbc.url"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every orderlens session relies on: adaptive execution re-plans
# joins and partition counts from runtime sizes and splits skewed join
# partitions; UTC keeps timestamps stable across machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "orderlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_code(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session has it,
    also if that folder came onto the session's path after its start. Packages
    shipped with ``--py-files`` are found as before."""
    root = str(Path(__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(x for x in (known, root) if x)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables and files.

    On a cluster one of the two settings must name it: by default the warehouse
    is a local folder, which every machine has for itself.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        context = spark.sparkContext
        if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.sql.warehouse.dir to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``; when
    the session names none, a folder under the output folder, which is
    shared storage on a cluster."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    sc.setCheckpointDir(configured or output_path(spark, "_checkpoints"))
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]
