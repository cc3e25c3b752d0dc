"""Filter and deduplicate documents by id while avoiding a shuffle of the retained text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.llm.scratch import MAX_BROADCAST_ROWS, MaterializedRows, materialize
from backissue.operators.joins import split_by_bloom_filter


def remove_documents(
    docs_df: DataFrame,
    rejected_df: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return documents whose ``doc_id`` is not in ``rejected_df``, preserving column order.

    The id comparison is null-safe. Above ``max_broadcast_rows`` ids, a fixed-size Bloom filter is
    broadcast instead of the ids, and only the documents that match it are shuffled.
    """
    return _split(
        docs_df, materialize(rejected_df.select("doc_id")), max_broadcast_rows
    )[1]


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id`` and ``text``. Text is shuffled only for duplicate ids."""
    duplicate_ids = materialize(
        docs_df.groupBy("doc_id").count().where("count > 1").drop("count")
    )
    if not duplicate_ids.n_rows:
        return docs_df
    candidates_df, unique_df = _split(docs_df, duplicate_ids, MAX_BROADCAST_ROWS)
    return unique_df.union(candidates_df.dropDuplicates(["doc_id", "text"]))


def _split(
    docs_df: DataFrame, ids: MaterializedRows, max_broadcast_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``doc_id`` is in ``ids`` and the rest."""
    keyed_df = docs_df.select("doc_id", F.struct("*").alias("row"))
    ids_df = ids.rows.toDF("listed_id")
    join_condition = F.expr("doc_id <=> listed_id")
    if ids.n_rows <= max_broadcast_rows:
        candidates_df = keyed_df
        non_candidates_df = keyed_df.limit(0)
        ids_df = F.broadcast(ids_df)
    else:
        # Force a sort-merge join: ids compress so well that the planner would broadcast far too many.
        candidates_df, non_candidates_df, ids_df = *split_by_bloom_filter(
            keyed_df, ids.rows
        ), ids_df.distinct().hint("merge")
    matched_df = candidates_df.join(ids_df, join_condition, "left_semi")
    unmatched_df = candidates_df.join(ids_df, join_condition, "left_anti").union(
        non_candidates_df
    )
    return matched_df.select("row.*"), unmatched_df.select("row.*")
