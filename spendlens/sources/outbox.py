"""Run-keyed table sinks: digest pages, cap requests and alerts are stored
here for another system to deliver."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_run(df: DataFrame, path: str, run_key_column: str = "run_key") -> None:
    """Store one run under ``path``, partitioned by its run key.

    Dynamic partition overwrite replaces exactly the run keys present in
    ``df``: rerunning a key replaces that run and other runs stay. A run
    with no rows writes nothing.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_key_column)
        .parquet(path)
    )


def run_folder(path: str, run_key: str) -> str:
    """Where the run ``run_key`` of the table at ``path`` is stored."""
    return f"{path}/run_key={quote(run_key, safe=' ')}"


def write_outbox(df: DataFrame, path: str, run_key: str) -> None:
    """Store ``df`` as run ``run_key`` of the outbox at ``path``, replacing
    an earlier run with that key, also by a run without rows."""
    df.drop("run_key").write.mode("overwrite").parquet(run_folder(path, run_key))


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored runs, read back with the run key as a string column."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # the outbox folder does not exist until a run stores rows
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)
