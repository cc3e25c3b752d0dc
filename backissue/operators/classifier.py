"""A multi-label keyword classifier for texts.

A word casts a weighted vote for a label if they co-occur far more often than expected by chance.
The model is a table of these votes and prediction is a join with it, so neither the vocabulary
nor the label set has to fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backissue.operators.joins import lookup_join
from backissue.operators.keyed import top_per_key
from backissue.session import spool

# How far a word-label count must exceed its expected value: as a ratio and in standard deviations.
_MIN_LIFT = 1.5
_MIN_DEVIATIONS = 4

# In a large corpus even a weak association is significant, so the label must also appear on this
# fraction of the texts containing the word. This limits each word to a few votes at any scale.
_MIN_PRECISION = 0.15

# Decimal sums are exact, so row order cannot change a ranking.
_VOTE_TYPE = "decimal(8, 6)"


@dataclass(frozen=True)
class KeywordModel:
    """A trained model: word-label weights in ``votes``, and each label's prior odds in ``odds``."""

    votes: DataFrame
    odds: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame) -> "KeywordModel":
        """Train in a single pass over rows with the array columns ``words`` and ``labels``."""
        # Null is a wildcard for any word or label, so one aggregation also gives the marginals.
        pairs = texts.selectExpr(
            "words", "explode(array_append(labels, null)) AS label"
        )
        pairs = pairs.selectExpr("explode(array_append(words, null)) AS word", "label")
        counts, _ = spool(pairs.groupBy("word", "label").agg(F.count("*").alias("n")))

        label_totals = counts.groupBy("label").agg(
            F.expr("sum(if(word IS NULL, n, 0)) AS n_texts"),
            F.expr("sum(n) AS n_words"),
        )
        corpus_totals = label_totals.where("label IS NULL").first()
        n_texts, n_words = (
            (corpus_totals.n_texts, corpus_totals.n_words) if corpus_totals else (1, 1)
        )
        labels = label_totals.where("label IS NOT NULL").selectExpr(
            "label",
            f"n_texts / ({n_texts} - n_texts + 1) AS odds",
            f"n_words / {n_words} AS share",
        )
        word_totals = counts.where("label IS NULL").selectExpr(
            "word", "n AS n_with_word"
        )
        repeated = counts.where("n > 1").join(word_totals, "word")
        frequent = repeated.where(f"n >= {_MIN_PRECISION}D * n_with_word")
        candidates = lookup_join(frequent, labels, "label", spread_by="word")
        significant = candidates.selectExpr(
            "*", "n_with_word * share AS expected"
        ).where(
            f"n >= greatest({_MIN_LIFT}D * expected, expected + {_MIN_DEVIATIONS} * sqrt(expected))"
        )
        vote = f"cast(n / (n_with_word + 1) * ln((n + 1) / (expected + 1)) AS {_VOTE_TYPE})"
        votes, _ = spool(
            significant.selectExpr("word", "label", "odds", f"{vote} AS vote")
        )
        return cls(votes, labels.drop("share"))

    def predict(self, texts: DataFrame, n: int) -> DataFrame:
        """Return the top ``n`` labels for each row, with ``seq_no``, ``score`` and ``confidence``.

        ``texts`` has ``words`` plus narrow key columns, which are passed through. Confidence is
        the label's fraction of the row's total score. If too few labels get votes, the result is
        padded with the most frequent labels.
        """
        key = [column for column in texts.columns if column != "words"]
        top_labels = self.odds.orderBy(F.desc("odds"), "label").limit(n)
        fallback = top_labels.agg(F.collect_list(F.struct("label", "odds"))).scalar()
        defaults = texts.select(*key, fallback.alias("fallback"))
        # Spark adds a filter before a plain explode, which would tokenize each text twice more.
        words = texts.selectExpr(*key, "explode_outer(words) AS word")
        word_votes = lookup_join(words, self.votes, "word", spread_by=", ".join(key))
        all_votes = word_votes.select(*key, "label", "odds", "vote").union(
            defaults.selectExpr(*key, "inline(fallback)", f"cast(0 AS {_VOTE_TYPE})")
        )
        grouped = all_votes.groupBy(*key, "label")
        scores = grouped.agg(F.expr("max(odds) + sum(vote) AS score"))
        confidence = F.col("score") / F.sum("score").over(Window.partitionBy(*key))
        predictions = scores.withColumn("confidence", confidence)
        return top_per_key(predictions, key, [F.desc("score"), "label"], n)
