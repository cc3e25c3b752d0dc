"""A Katz back-off language model stored in partitioned tables.

Low counts are discounted with Good-Turing. The leftover probability mass in each context is
distributed over its unseen words, in proportion to their lower-order probabilities (Katz,
"Estimation of probabilities from sparse data", 1987)::

    P(w | h) = c*(h w) / total(h)          if h w was seen
               backoff(h) * P(w | h')      otherwise, where h' is h without its first word

    backoff(h) = (1 - sum of P(w | h)) / (1 - sum of P(w | h')), both over the words seen after h

The leftover unigram mass is assigned to the unknown word. If nothing is discounted in a context,
its total is incremented by one so that no text has zero probability. N-grams are not pruned.
"""

import json
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.llm import blocks
from backissue.llm.blocks import Block
from backissue.llm.ngram_tables import (
    Tokens,
    count_ngrams,
    count_words,
    id_columns,
    join_ngram_tables,
)
from backissue.llm.scratch import materialize, stored
from backissue.operators.joins import lookup_join
from backissue.sources.files import HadoopFolder

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class ModelStats:
    """Model metadata stored alongside the n-gram tables.

    ``discounted[k - 1][c]`` is c* for n-grams of order k. Higher counts are not discounted.
    """

    n_shards: int
    n_tokens: int
    n_distinct: int
    discounted: list[list[float]]
    freed: float

    @property
    def order(self) -> int:
        return len(self.discounted)

    @property
    def total(self) -> int:
        return self.n_tokens + (not self.freed)


@dataclass(frozen=True)
class KatzModel:
    spark: SparkSession
    location: str
    totals: ModelStats

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "KatzModel":
        stats_json = HadoopFolder(spark, location).read_text("totals.json")
        return cls(spark, location, ModelStats(**json.loads(stats_json)))

    def table(self, order: int) -> DataFrame:
        """Read one order's n-grams. All but the highest order include ``total`` and ``backoff``."""
        return self.spark.read.parquet(f"{self.location}/order={order}")

    def score(
        self, docs_df: DataFrame, block_bytes: int = blocks.BLOCK_BYTES
    ) -> DataFrame:
        """Return one row per input row, with the log10 probability of its text as ``score``.

        Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
        empty text has only the end token. ``n_known`` counts how many of the ``n_tokens`` were seen
        in training. ``unigram_score`` is a unigram baseline with add-one smoothing.

        Each shard processes all lookups for its n-grams at once, so scoring a corpus many times
        larger than the training data requires a model with more shards.
        """
        stats = self.totals
        encoded_df = blocks.word_blocks(
            docs_df, blocks.lowered_words, stats.n_shards, block_bytes
        )
        tables = [self.table(order) for order in range(1, stats.order + 1)]
        joined_df, lookups = join_ngram_tables(encoded_df, tables, stats.n_shards)
        return blocks.map_blocks(
            joined_df,
            lambda block: _scored(block, Tokens(block, lookups), stats),
            SCORE_SCHEMA,
        )


def fit_katz(
    docs_df: DataFrame,
    location: str,
    order: int = 2,
    max_discounted_count: int = 5,
    n_shards: int | None = None,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> KatzModel:
    """Fit a model on all n-grams up to ``order`` and save it to a new directory.

    Duplicate rows are counted separately. If the input is empty, every token is unknown and has
    probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    n_shards = n_shards or blocks.estimate_shard_count(docs_df)
    with ExitStack() as stack:
        encoded_df = blocks.word_blocks(
            docs_df, blocks.lowered_words, n_shards, block_bytes
        )
        encoded_df = stack.enter_context(stored(encoded_df)).rows
        count_tables, counts_df = [], count_words(encoded_df, n_shards)
        while len(count_tables) < order - 1:
            count_tables.append(stack.enter_context(stored(counts_df)).rows)
            counts_df = count_ngrams(encoded_df, count_tables, n_shards)
        count_tables.append(materialize(counts_df, f"{location}/order={order}").rows)

        stats = _compute_model_stats(count_tables, max_discounted_count, n_shards)
        lower_order_df = None
        for k in range(1, order):
            weighted_df = _with_backoff(
                count_tables[k - 1], count_tables[k], lower_order_df, k, stats
            )
            lower_order_df = materialize(weighted_df, f"{location}/order={k}").rows
    HadoopFolder(docs_df.sparkSession, location).create_text(
        "totals.json", json.dumps(asdict(stats))
    )
    return KatzModel(docs_df.sparkSession, location, stats)


def good_turing_counts(
    count_of_counts: Mapping[int, int], max_count: int
) -> list[float]:
    """Return the discounted count c* for each count c from 0 to ``max_count``.

    A count is left unchanged if its estimate falls outside (0, c).
    """
    n = [count_of_counts.get(count, 0) for count in range(max_count + 2)]
    correction = (max_count + 1) * n[max_count + 1] / n[1] if n[1] else 1.0

    def estimate(count: int) -> float:
        if not n[count] or correction >= 1:
            return float(count)
        discounted = ((count + 1) * n[count + 1] / n[count] - count * correction) / (
            1 - correction
        )
        return discounted if 0 < discounted < count - 1e-9 else float(count)

    return [estimate(count) for count in range(max_count + 1)]


def _compute_model_stats(
    count_tables: list[DataFrame], max_count: int, n_shards: int
) -> ModelStats:
    capped_count = F.least("count", F.lit(max_count + 2)).alias("level")
    histograms = [
        table.groupBy(capped_count)
        .agg(F.count("*").alias("n"), F.sum("count").alias("tokens"))
        .collect()
        for table in count_tables
    ]
    discounted = [
        good_turing_counts({row.level: row.n for row in rows}, max_count)
        for rows in histograms
    ]
    unigram_histogram = histograms[0]
    return ModelStats(
        n_shards=n_shards,
        n_tokens=sum(row.tokens for row in unigram_histogram),
        n_distinct=sum(row.n for row in unigram_histogram),
        discounted=discounted,
        freed=sum(
            n * (count - discounted[0][count])
            for count, n, _ in unigram_histogram
            if count <= max_count
        ),
    )


def _with_backoff(
    contexts_df: DataFrame,
    higher_order_df: DataFrame,
    lower_order_df: DataFrame | None,
    k: int,
    stats: ModelStats,
) -> DataFrame:
    """Add ``total`` and ``backoff`` to order-k n-grams. Both are 0 if there is no continuation."""

    def apply_discount(column: str, order: int) -> Column:
        discount_table = stats.discounted[order - 1]
        count = F.col(column)
        return F.when(
            count < len(discount_table), F.lit(discount_table)[count]
        ).otherwise(count)

    key_cols = id_columns(k)
    sums_df = higher_order_df.groupBy(key_cols).agg(
        F.sum("count").alias("seen"),
        F.sum(F.col("count") - apply_discount("count", k + 1)).alias("freed"),
        F.sum(apply_discount("suffix_count", k)).alias("covered"),
    )
    if lower_order_df is None:
        sums_df = sums_df.withColumn("shorter_total", F.lit(stats.total))
    else:
        suffix_totals_df = lower_order_df.select(F.array(key_cols[:-1]), "total").toDF(
            "suffix", "shorter_total"
        )
        with_suffix_df = sums_df.withColumn("suffix", F.array(key_cols[1:]))
        sums_df = lookup_join(
            with_suffix_df, suffix_totals_df, "suffix", spread_by="w1"
        )
    weights_df = sums_df.withColumn(
        "total", F.expr("seen + int(freed = 0)")
    ).selectExpr(
        *key_cols,
        "total",
        "if(freed = 0, 1, freed) / total / (1 - covered / shorter_total) AS backoff",
    )
    weighted_df = contexts_df.join(weights_df.hint("merge"), key_cols, "left").fillna(
        0, ["total", "backoff"]
    )
    return weighted_df.sortWithinPartitions("shard", *key_cols)


def _scored(block: Block, tokens: Tokens, stats: ModelStats) -> pa.RecordBatch:
    counts = tokens.entries(1)["count"]
    unigram_log_probs = np.log10((counts + 1) / (stats.n_tokens + stats.n_distinct + 1))
    return pa.record_batch(
        {
            "doc_id": block.doc_ids(),
            "n_tokens": block.lengths() + 1,
            "n_known": tokens.sums(counts > 0),
            "unigram_score": tokens.sums(unigram_log_probs),
            "score": tokens.sums(
                np.log10(_compute_probabilities(tokens, stats, stats.order)[0])
            ),
        }
    )


def _compute_probabilities(
    tokens: Tokens, stats: ModelStats, order: int
) -> tuple[np.ndarray, dict]:
    """Return each token's conditional probability and the n-gram entries for ``order``.

    Each token is conditioned on up to ``order - 1`` preceding tokens.
    """
    if order == 1:
        total = stats.total
        unseen_probs = (stats.freed or 1) / stats.total
    else:
        lower_order_probs, contexts = _compute_probabilities(tokens, stats, order - 1)
        total = np.roll(contexts["total"], 1)
        unseen_probs = np.where(
            total > 0,
            np.roll(contexts["backoff"], 1) * lower_order_probs,
            lower_order_probs,
        )
    entries = tokens.entries(order)
    counts = entries["count"]
    discount_table = np.array(stats.discounted[order - 1])
    discounted = np.where(
        counts < len(discount_table), discount_table.take(counts, mode="clip"), counts
    )
    return (
        np.where(counts > 0, discounted / np.maximum(total, 1), unseen_probs),
        entries,
    )
