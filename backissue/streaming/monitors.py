"""Streaming jobs that monitor the API and the loader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.functions.times import time_bucket
from backissue.operators.joins import filter_by_keys
from backissue.operators.keyed import deduplicate_stream
from backissue.operators.ordered import OrderedGroups
from backissue.operators.records import with_validity_flags
from backissue.operators.responses import has_no_body
from backissue.schemas import DOUBLE, LONG, TIMESTAMP, columns
from backissue.sources.dataset import Dataset
from backissue.sources.table import Table
from backissue.streaming.job import StreamJob

STALL_SECONDS = 300

_SLOT_SCHEMA = columns(
    run_id=LONG,
    slot=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    n_batches=LONG,
    n_done=LONG,
)


class FetchHealth(StreamJob):
    """Tracks the article endpoint's error rate and mean latency over one-hour sliding windows.

    Windows never expire, so late responses update the existing rows.
    """

    inputs = ("article_responses",)
    schema = columns(
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        n_responses=LONG,
        n_empty=LONG,
        n_good=LONG,
        error_share=DOUBLE,
        mean_elapsed_ms=DOUBLE,
    )
    key = ("window_start",)

    def stream(self) -> DataFrame:
        responses_df = self.inbox.read_stream("article_responses")
        flagged_df = with_validity_flags(
            responses_df.withColumn("is_empty", has_no_body())
        ).select("response_id", "fetched_at", "elapsed_ms", "is_empty", "is_good")
        deduplicated_df = deduplicate_stream(flagged_df, "response_id")
        windows = deduplicated_df.groupBy(
            F.window("fetched_at", "1 hour", "15 minutes")
        )
        return windows.agg(
            F.expr("count(*) AS n_responses"),
            F.expr("count_if(is_empty) AS n_empty"),
            F.expr("count_if(is_good) AS n_good"),
            F.expr("count_if(NOT is_good) / count(*) AS error_share"),
            F.expr("avg(elapsed_ms) AS mean_elapsed_ms"),
        ).selectExpr("window.start AS window_start", "window.end AS window_end", "*")


class LoadSessions(StreamJob):
    """Sessionizes each load run, splitting on gaps longer than ``STALL_SECONDS``.

    An auxiliary table aggregates each run's batches into time buckets (slots) of that length. A
    longer gap cannot fit within a bucket, so sessions consist of whole buckets. A run's sessions
    are recomputed whenever its buckets change.
    """

    inputs = ("batch_log",)
    schema = columns(
        run_id=LONG,
        first_finished_at=TIMESTAMP,
        last_finished_at=TIMESTAMP,
        n_batches=LONG,
        n_done=LONG,
    )
    key = ("run_id",)

    def __init__(self, source: Dataset, location: str):
        super().__init__(source, location)
        self._slots = Table(
            source.spark, f"{location}/slots", _SLOT_SCHEMA, ("run_id", "slot")
        )

    def stream(self) -> DataFrame:
        batch_log_df = deduplicate_stream(
            self.inbox.read_stream("batch_log"), "batch_id"
        )
        return batch_log_df.groupBy(
            "run_id", time_bucket("finished_at", STALL_SECONDS).alias("slot")
        ).agg(
            F.min("finished_at").alias("first_at"),
            F.max("finished_at").alias("last_at"),
            F.count("*").alias("n_batches"),
            F.sum("n_rows").alias("n_done"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted_part = self._slots.upsert(batch_df)
        if upserted_part.n_rows:
            run_ids_df = self._slots.read_parts(upserted_part).select("run_id")
            self.table.upsert(
                self._sessions(filter_by_keys(self._slots.read(), run_ids_df))
            )
        self._slots.release()

    @staticmethod
    def _sessions(buckets_df: DataFrame) -> DataFrame:
        run_groups = OrderedGroups.of(buckets_df, ["run_id"], ["slot"]).scan(
            previous={"before": "last_at"}
        )
        new_session_expr = (
            f"if(first_at - before > INTERVAL {STALL_SECONDS} SECONDS, 1, 0)"
        )
        buckets_df = run_groups.scan(running={"session_no": new_session_expr}).rows
        sessions_df = buckets_df.groupBy("run_id", "session_no").agg(
            F.min("first_at").alias("first_finished_at"),
            F.max("last_at").alias("last_finished_at"),
            F.sum("n_batches").alias("n_batches"),
            F.sum("n_done").alias("n_done"),
        )
        return sessions_df.drop("session_no")
