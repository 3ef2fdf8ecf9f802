"""The lasting ledger of billing-disable requests, shared by every capping job.

Streams and batch runs ask the ledger before they request anything, so a project
is asked to be disabled once per enable epoch, whichever job sees the overspend
first. A run stores its requests together with their alert texts in one file
under its own key. If the run is repeated, e.g. a micro-batch after a restart, it
finds them there and keeps them: by then the project may well be disabled, and
deciding again would lose the request.

Layout: ``imported/`` holds entries taken over from an earlier ledger,
``requests/run_key=.../`` one folder per run, ``streams/NAME/`` the checkpoint
and the rejected messages of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators import notifications as N
from spendlens.sources import outbox, schemas
from spendlens.sources.storage import exists

REQUEST_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("enable_epoch", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("cost_amount", T.DoubleType()),
    T.StructField("budget_amount", T.DoubleType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("status_assumed", T.BooleanType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("run_key", T.StringType()),
])
ENTRY_COLUMNS = [f.name for f in schemas.CAP_LEDGER.fields]


class CapLedger:
    """The ledger stored at ``path``; it comes into being with its first run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _complete(self, folder: str) -> bool:
        return exists(self.spark, f"{folder}/_SUCCESS")

    def import_entries(self, entries: DataFrame) -> None:
        """Take over the entries of an earlier ledger, once; later calls do nothing."""
        folder = f"{self.path}/imported"
        if not self._complete(folder):
            entries.select(*ENTRY_COLUMNS).write.mode("overwrite").parquet(folder)

    def requests(self) -> DataFrame:
        """Every request made through this ledger, with its alert text as ``message``."""
        return outbox.read_runs(self.spark, f"{self.path}/requests", REQUEST_SCHEMA)

    def alerts(self) -> DataFrame:
        """One alert per request, for a delivery process to pick up."""
        return self.requests().select("project_id", "enable_epoch", "message", "run_key")

    def entries(self) -> DataFrame:
        """One row per project and enable epoch ever requested. Should two jobs
        have asked at the same moment, the earlier request counts."""
        imported = f"{self.path}/imported"
        made = self.requests().select(*ENTRY_COLUMNS)
        if self._complete(imported):
            made = made.unionByName(self.spark.read.schema(schemas.CAP_LEDGER).parquet(imported))
        first = F.min(F.struct("requested_at", "run_key", "message_id")).alias("first")
        return made.groupBy("project_id", "enable_epoch").agg(first).select(
            "project_id", "enable_epoch", "first.message_id", "first.requested_at", "first.run_key"
        )

    def request(self, billed: DataFrame, run_key: str) -> DataFrame:
        """Request a disable for each billed breach that the ledger does not know
        and return the requests of this run.

        A key stands for one run over one set of messages: a run that has stored
        its requests under it, also if there were none, is not decided again.
        """
        folder = outbox.run_folder(f"{self.path}/requests", run_key)
        if not self._complete(folder):
            # What a broken attempt of this very run may have left does not count.
            known = self.entries().where(F.col("run_key") != F.lit(run_key))
            actions = N.cap_actions(billed, known)
            alerts = N.cap_alert_text().alias("message")
            # One row per overspent project, so one file, which appears as a whole.
            actions.select(*N.ACTION_COLUMNS, F.current_timestamp().alias("requested_at"), alerts).coalesce(1).write.mode("overwrite").parquet(folder)
        return self.requests().where(F.col("run_key") == F.lit(run_key))
