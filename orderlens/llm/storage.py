"""Tables and folders that a job keeps in the cluster's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import checkpoint_dir, share_code


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of a folder of Parquet tables, for queries whose tasks may run this package."""
    share_code(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below ``spark.checkpoint.dir``; nothing is there yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    Later reads neither repeat its work nor depend on the executors that did
    it. The planner also knows the size of the result, so it broadcasts it in
    a join only when it is under ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder`` whose writing job has finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(x.getPath().getParent().getName() for x in found or [])
