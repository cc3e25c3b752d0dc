"""Detect themes in a corpus by clustering words that frequently co-occur.

Every recurring word is considered, and the number of themes is inferred from the data. Word pairs
are generated within each text, so the cost is linear in the number of texts and quadratic in the
number of recurring words per text.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.operators.cooccurrence import count_cooccurrences
from backissue.operators.graph import connected_components
from backissue.operators.joins import lookup_join
from backissue.operators.keyed import top_per_key
from backissue.operators.ordered import with_row_number
from backissue.session import spool

_MIN_DOC_FREQUENCY = 3
_MAX_DOC_FREQUENCY_RATIO = 0.2

_NEIGHBORS_PER_WORD = 3
_MIN_SIMILARITY = 0.08

_N_KEYWORDS = 10
_MIN_WORDS_PER_TEXT = 2
_MIN_SURPRISAL_PER_TEXT = 3


def find_themes(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return theme assignments and summaries, given rows of ``obj_id`` and distinct ``words``.

    The first result has ``theme`` and ``obj_id``; a text can have several themes, or none. The
    second has ``theme``, its ``keywords`` and the ``share`` of all texts assigned to it.
    """
    texts, n_texts = spool(texts.withColumn("text_no", F.monotonically_increasing_id()))
    postings = texts.selectExpr(
        "obj_id", "text_no", "size(words) AS length", "explode(words) AS word"
    )
    n_postings = texts.selectExpr("nvl(sum(size(words)), 0)").first()[0]
    vocabulary, n_words = spool(_build_vocabulary(postings, n_texts))

    edges, _ = spool(_build_similarity_edges(postings, vocabulary, n_words, n_postings))
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS word", "group_id AS theme"
    )
    theme_words, _ = spool(
        components.join(vocabulary.select("word", "n_texts"), "word")
    )

    matches = lookup_join(
        postings, theme_words.drop("n_texts"), "word", spread_by="obj_id"
    )
    by_text = matches.groupBy("theme", "obj_id", "length")
    matches, _ = spool(by_text.agg(F.collect_list("word").alias("words")))
    base_rates = theme_words.groupBy("theme").agg(
        F.expr(f"sum(n_texts) / {n_postings} AS rate")
    )
    # Require a minimum surprisal, since a long text matches a few words of many themes by chance.
    assignments = lookup_join(matches, base_rates, "theme", spread_by="obj_id").where(
        f"size(words) >= {_MIN_WORDS_PER_TEXT} "
        f"AND {_poisson_surprisal_sql('size(words)', 'rate * length')} >= {_MIN_SURPRISAL_PER_TEXT}"
    )
    word_counts = (
        assignments.selectExpr("theme", "explode(words) AS word")
        .groupBy("theme", "word")
        .count()
    )
    top_words = top_per_key(
        word_counts, ["theme"], [F.desc("count"), "word"], _N_KEYWORDS
    )
    keywords = top_words.groupBy("theme").agg(
        F.expr("sort_array(collect_list(struct(seq_no, word))).word AS keywords")
    )
    theme_sizes = assignments.groupBy("theme").agg(F.count("*").alias("n_articles"))
    themes = keywords.join(theme_sizes, "theme").withColumn(
        "share", F.col("n_articles") / n_texts
    )
    return assignments.select("theme", "obj_id"), spool(themes)[0]


def compute_rubric_coverage(
    assignments: DataFrame, themes: DataFrame, rubric_sets: DataFrame
) -> DataFrame:
    """Compute coverage per theme from the :func:`find_themes` results and each text's ``rubric_ids``.

    A rubric covers a theme if it lists a substantial share of its texts and the theme is far more
    common there than overall, which excludes catch-all rubrics. ``coverage`` is the share of the
    theme's texts listed in a covering rubric.
    """
    by_rubric = rubric_sets.selectExpr("explode(rubric_ids) AS rubric_id").groupBy(
        "rubric_id"
    )
    with_rubrics, _ = spool(assignments.join(rubric_sets, "obj_id", "left"))
    theme_rubrics = with_rubrics.selectExpr("theme", "explode(rubric_ids) AS rubric_id")
    overlap_counts = (
        theme_rubrics.groupBy("theme", "rubric_id").count().join(themes, "theme")
    )
    candidates = overlap_counts.where("count > 1 AND 5 * count >= n_articles")
    covering_rubrics = candidates.join(
        by_rubric.agg(F.count("*").alias("n_listed")), "rubric_id"
    ).where("count / n_listed >= least(3 * share, 0.8)")
    rubrics_by_theme = covering_rubrics.groupBy("theme").agg(
        F.collect_list("rubric_id").alias("covering")
    )
    joined = lookup_join(
        with_rubrics, rubrics_by_theme, "theme", "left", spread_by="obj_id"
    )
    coverage = joined.groupBy("theme").agg(
        F.expr("min(obj_id) AS example_id"),
        F.expr("sort_array(nvl(first(covering), array())) AS covering_rubrics"),
        F.expr("count_if(arrays_overlap(rubric_ids, covering)) / count(*) AS coverage"),
    )
    return themes.drop("share").join(coverage, "theme")


def _build_vocabulary(postings: DataFrame, n_texts: int) -> DataFrame:
    """Return the words within the document frequency bounds, numbered by ascending frequency."""
    word_stats = postings.groupBy("word").agg(
        F.count("*").alias("n_texts"), F.avg("length").alias("mean_length")
    )
    max_doc_frequency = _MAX_DOC_FREQUENCY_RATIO * n_texts
    vocabulary = word_stats.where(
        F.col("n_texts").between(_MIN_DOC_FREQUENCY, max_doc_frequency)
    )
    return with_row_number(vocabulary, ["n_texts", "word"]).withColumnRenamed(
        "seq_no", "word_no"
    )


def _find_similar_word_pairs(
    postings: DataFrame, vocabulary: DataFrame, n_postings: int
) -> DataFrame:
    """Return word pairs ``a``, ``b`` that meet the Jaccard threshold, with their count ``n_both``.

    Prefix filtering is not used: at such a low threshold a prefix covers nearly all of a word's
    texts, and the rest would have to be counted in a second join.
    """
    doc_frequencies = vocabulary.select("word", "word_no", "n_texts")
    indexed_postings = lookup_join(
        postings.select("text_no", "word"), doc_frequencies, "word", spread_by="text_no"
    )
    pairs = count_cooccurrences(
        indexed_postings.drop("word"), n_postings, _MIN_DOC_FREQUENCY, _MIN_SIMILARITY
    )
    for side in "ab":
        word_lookup = vocabulary.selectExpr(
            f"word_no AS {side}_no", f"struct(*) AS {side}"
        )
        pairs = pairs.join(word_lookup, f"{side}_no")
    pairs = pairs.selectExpr(
        "*", "n_both / (a.n_texts + b.n_texts - n_both) AS similarity"
    )
    return pairs.where(f"similarity >= {_MIN_SIMILARITY}").select(
        "a", "b", "n_both", "similarity"
    )


def _build_similarity_edges(
    postings: DataFrame, vocabulary: DataFrame, n_words: int, n_postings: int
) -> DataFrame:
    """Link each word to the most similar words that co-occur with it far more than by chance."""
    expected = (
        f"greatest(a.mean_length, b.mean_length) * a.n_texts * b.n_texts / {n_postings}"
    )
    significant_pairs = _find_similar_word_pairs(
        postings, vocabulary, n_postings
    ).where(
        f"{_poisson_surprisal_sql('n_both', expected)} >= {math.log(n_words + 1) + 4}"
    )
    symmetric_edges = significant_pairs.selectExpr(
        "stack(2, a.word, b.word, b.word, a.word) AS (source, target)", "similarity"
    )
    top_edges = top_per_key(
        symmetric_edges,
        ["source"],
        [F.desc("similarity"), "target"],
        _NEIGHBORS_PER_WORD,
    )
    return top_edges.select("source", "target")


def _poisson_surprisal_sql(observed: str, expected: str) -> str:
    """Return SQL for a lower bound on ``-ln P(X >= observed)``, where X ~ Poisson(``expected``)."""
    return f"if({observed} > {expected}, {observed} * ln({observed} / ({expected})) - {observed} + {expected}, 0)"
