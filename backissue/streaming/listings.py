"""Streaming jobs that process raw listing responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.functions.times import seconds_between
from backissue.operators.joins import filter_by_keys
from backissue.operators.links import extract_article_links
from backissue.operators.records import with_validity_flags
from backissue.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, columns
from backissue.session import spooled
from backissue.sources.dataset import Dataset
from backissue.sources.table import Table
from backissue.streaming.job import StreamJob

_PAIR_CYCLE_SCHEMA = columns(rubric_id=TEXT, object_id=TEXT, cycle_id=LONG)


class LinkSightings(StreamJob):
    """Tracks when each article was first and last seen in each rubric, and in how many cycles.

    An exact distinct count needs a row per rubric, article and cycle, far too many for a state
    store. These rows go in an auxiliary table, and each micro-batch reads only its own cycle range.
    """

    inputs = ("listing_responses",)
    schema = columns(
        rubric_id=TEXT,
        object_id=TEXT,
        first_seen_at=TIMESTAMP,
        last_seen_at=TIMESTAMP,
        n_cycles=LONG,
    )
    key = ("rubric_id", "object_id")

    def __init__(self, source: Dataset, location: str):
        super().__init__(source, location)
        self._counted = Table(source.spark, f"{location}/counted", _PAIR_CYCLE_SCHEMA)

    def stream(self) -> DataFrame:
        links_df = extract_article_links(self.inbox.read_stream("listing_responses"))
        return links_df.select(*_PAIR_CYCLE_SCHEMA.names, "fetched_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        per_cycle_df = batch_df.groupBy(_PAIR_CYCLE_SCHEMA.names).agg(
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
        with spooled(per_cycle_df) as (per_cycle_df, _):
            # The batch_id label prevents double counting on replay after a failure between writes.
            if self.table.version().labels.get("batch_id") != batch_id:
                self.table.upsert(self._totals_with(per_cycle_df), batch_id=batch_id)
            self._counted.append(per_cycle_df)
        self._counted.release()

    def _totals_with(self, per_cycle_df: DataFrame) -> DataFrame:
        min_cycle, max_cycle = per_cycle_df.agg(
            F.min("cycle_id"), F.max("cycle_id")
        ).first()
        counted_df = self._counted.read().where(
            F.col("cycle_id").between(F.lit(min_cycle), F.lit(max_cycle))
        )
        uncounted_df = per_cycle_df.join(
            counted_df, _PAIR_CYCLE_SCHEMA.names, "left_anti"
        )
        updates_df = per_cycle_df.selectExpr("*", "0L AS n_cycles").union(
            uncounted_df.selectExpr("*", "1L")
        )
        existing_totals_df = filter_by_keys(
            self.table.read(), per_cycle_df.select(*self.key)
        )
        grouped = updates_df.unionByName(
            existing_totals_df, allowMissingColumns=True
        ).groupBy(*self.key)
        return grouped.agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("n_cycles").alias("n_cycles"),
            F.count("cycle_id").alias("n_news"),
        ).where("n_news > 0")


class FetchLag(StreamJob):
    """Measures the lag from first listing to first valid response for IDs not in ``articles``.

    The two streams are unioned and aggregated to two timestamps per ID. A stream-stream join would
    keep every row of both in state, since either side can arrive first or arbitrarily late.
    """

    inputs = ("listing_responses", "article_responses")
    schema = columns(
        object_id=TEXT,
        first_listed_at=TIMESTAMP,
        first_loaded_at=TIMESTAMP,
        lag_seconds=DOUBLE,
    )
    key = ("object_id",)

    def __init__(self, source: Dataset, location: str, articles: DataFrame):
        super().__init__(source, location)
        self._stored_ids = self.frozen(
            "stored_ids", articles.selectExpr("obj_id AS object_id")
        )

    def stream(self) -> DataFrame:
        listed_df = extract_article_links(self.inbox.read_stream("listing_responses"))
        loaded_df = with_validity_flags(
            self.inbox.read_stream("article_responses")
        ).where("is_good")
        events_df = listed_df.selectExpr(
            "object_id", "fetched_at AS listed_at"
        ).unionByName(
            loaded_df.selectExpr("request_id AS object_id", "fetched_at AS loaded_at"),
            allowMissingColumns=True,
        )
        return events_df.groupBy("object_id").agg(
            F.min("listed_at").alias("first_listed_at"),
            F.min("loaded_at").alias("first_loaded_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lag_seconds = seconds_between("first_listed_at", "first_loaded_at")
        lags_df = batch_df.where("first_listed_at IS NOT NULL").withColumn(
            "lag_seconds", lag_seconds
        )
        self.table.upsert(lags_df.join(self._stored_ids, "object_id", "left_anti"))
