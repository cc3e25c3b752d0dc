"""Streaming jobs that populate the article table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from backissue import schemas
from backissue.operators import records
from backissue.operators.joins import filter_by_keys
from backissue.operators.keyed import last_per_key
from backissue.operators.links import article_links, new_article_ids
from backissue.operators.responses import RESPONSE_ORDER
from backissue.sources.dataset import Dataset
from backissue.sources.table import Part
from backissue.streaming.job import StreamJob


class NewArticleQueue(StreamJob):
    """Enqueues each linked article ID that is not in ``articles``, exactly once.

    Incoming IDs are deduplicated against the queue table itself.
    """

    inputs = ("rubrics_objects",)
    schema = schemas.text_columns("object_id")
    key = ("object_id",)

    def __init__(self, source: Dataset, location: str, articles: DataFrame):
        super().__init__(source, location)
        self._stored_ids = self.frozen("stored_ids", articles.select("obj_id"))

    def stream(self) -> DataFrame:
        return article_links(self.inbox.read_stream("rubrics_objects")).select(
            "object_id", "kind"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        linked_ids_df = batch_df.selectExpr("object_id AS obj_id")
        existing_ids_df = filter_by_keys(
            self._stored_ids.union(self.table.read()), linked_ids_df
        )
        self.table.append(new_article_ids(batch_df, existing_ids_df).toDF("object_id"))


class ArticleMerge(StreamJob):
    """Upserts the latest valid response for each article, regardless of arrival order.

    Each row records its source response, so late data cannot overwrite newer data. An invalid
    response sets the error status only if the article is missing or pending. The table is
    initialized from ``seed``.
    """

    inputs = ("article_responses",)
    schema = schemas.joined(
        schemas.ARTICLES,
        schemas.columns(fetched_at=schemas.TIMESTAMP, response_id=schemas.LONG),
    )
    key = ("obj_id",)

    def __init__(self, source: Dataset, location: str, seed: Sequence[Part] = ()):
        super().__init__(source, location)
        self.table.create_if_absent(seed)

    def stream(self) -> DataFrame:
        return self.inbox.read_stream("article_responses")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Invalid responses, like seeded rows, have null ordering columns, and nulls sort first.
        order_expr = f"struct({', '.join(RESPONSE_ORDER)})"
        responses_df = records.key_by_request_id(
            records.with_document(batch_df)
        ).selectExpr(
            "obj_id",
            "migration_status",
            "document",
            *(f"if(is_good, {column}, null) AS {column}" for column in RESPONSE_ORDER),
        )
        existing_df = filter_by_keys(
            self.table.read(), batch_df.selectExpr("request_id AS obj_id")
        ).selectExpr(
            "obj_id",
            *schemas.RESERVED_COLUMNS,
            "migration_status AS stored_status",
            f"{order_expr} AS stored_origin",
        )
        latest_df = last_per_key(responses_df, ["obj_id"], RESPONSE_ORDER).join(
            existing_df, "obj_id", "left"
        )
        updates_df = latest_df.where(
            f"stored_status IS NULL OR {order_expr} > stored_origin"
        )
        self.table.upsert(records.with_payload_columns(updates_df))
