"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is represented by its own surface features and those of the previous and next lines. A
document's score is the length-weighted mean of its lines' probabilities of being good.
"""

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.llm import crf

SCORE_SCHEMA = "doc_id long, score double, line_scores array<double>"

_SENTENCE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = [
    characters.encode()
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_PUNCTUATION,
        "".join(c for c in string.punctuation if c not in _SENTENCE_PUNCTUATION),
    )
]
_N_FEATURES = 13
_DOCUMENT_BATCH_SIZE = 1000


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and CRF weights, a few dozen numbers in total."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``line_scores`` for each input row.

        Blank lines are skipped; null or all-blank text scores 0. The score depends only on the
        text, whatever its length, and requires no shuffle.
        """
        texts_df = docs_df.select(F.col("doc_id").cast("long"), "text")
        return texts_df.mapInArrow(lambda batches: self._scored(batches), SCORE_SCHEMA)

    def score_of(self, text: Column | str) -> Column:
        """Return ``score`` as a column expression, so rows can be filtered as they are read."""

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batch_scores = [self._judged(batch)[0] for batch in _iter_batches(texts)]
            return pa.chunked_array(batch_scores, pa.float64()).combine_chunks()

        return score_texts(text)

    def _scored(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in _iter_batches(batch):
                columns = [docs["doc_id"], *self._judged(docs["text"])]
                yield pa.record_batch(columns, ["doc_id", "score", "line_scores"])

    def _judged(self, texts: pa.Array) -> tuple[pa.DoubleArray, pa.ListArray]:
        """Return the document score and line scores for each text."""
        line_features, chains = _extract_features(texts)
        features = _add_neighbour_features(
            (line_features - self.mean) / self.spread, chains
        )
        line_scores = chains.posterior(
            features @ self.weights, self.transitions
        ).marginals
        offsets = np.concatenate([[0], np.cumsum(chains.lengths)])
        return pa.array(
            _length_weighted_mean(line_scores, line_features, chains)
        ), pa.ListArray.from_arrays(offsets, line_scores)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 500,
    penalty: float = 1.0,
) -> QualityModel:
    """Fit a quality model on ``labels_df``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    Samples the ``max_documents`` labelled documents with the lowest id hashes, then drops those
    with more than ``max_lines`` lines. Only their line features are collected to the driver. Other
    label values and null ids are ignored, and conflicting labels for an id resolve to the lower
    one. If the sample is empty, the model scores every line 0.5.
    """
    valid_labels_df = labels_df.where("quality IN (0, 1)").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sampled_labels_df = deduped_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    sample_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )

    @F.arrow_udf("binary")
    def featurize(texts: pa.Array) -> pa.Array:
        line_features, chains = _extract_features(texts)
        matrices = np.split(line_features, np.cumsum(chains.lengths))[:-1]
        return pa.array(
            [m.tobytes() if len(m) <= max_lines else b"" for m in matrices], pa.binary()
        )

    features_df = sample_df.select(
        "doc_id", "quality", featurize("text").alias("measures")
    )
    rows = sorted(
        features_df.groupBy("doc_id", "quality").agg(F.max("measures")).collect()
    )
    doc_features = [
        np.frombuffer(feature_bytes).reshape(-1, _N_FEATURES)
        for _, _, feature_bytes in rows
    ]
    if not sum(map(len, doc_features)):
        zeros = np.zeros(_N_FEATURES)
        return QualityModel(
            zeros, zeros + 1, np.zeros(3 * _N_FEATURES + 1), np.zeros((2, 2))
        )
    chains = crf.Chains(np.array([len(matrix) for matrix in doc_features]))
    return _fit_model(
        np.concatenate(doc_features),
        chains,
        np.array([row.quality for row in rows]),
        penalty,
    )


def _fit_model(
    line_features: np.ndarray,
    chains: crf.Chains,
    doc_labels: np.ndarray,
    penalty: float,
) -> QualityModel:
    """Fit the CRF on line-level pseudo-labels, since only documents are labelled.

    Each line inherits its document's label, and a per-line classifier is fitted to those labels.
    Its predictions replace the inherited labels wherever their length-weighted mean agrees with
    the document's label. This lets the CRF learn that a bad document can contain a good line, and
    vice versa.
    """
    mean = line_features.mean(axis=0)
    std = np.maximum(line_features.std(axis=0), 0.02)
    features = _add_neighbour_features((line_features - mean) / std, chains)
    local_features = features[:, : _N_FEATURES + 1]
    inherited_labels = doc_labels[chains.owner]
    weights, _ = crf.fit(
        local_features,
        inherited_labels,
        crf.Chains(np.ones(len(local_features), int)),
        penalty,
    )
    predictions = local_features @ weights > 0
    matches_doc_label = (
        _length_weighted_mean(predictions, line_features, chains) >= 0.5
    ) == doc_labels
    line_labels = np.where(
        matches_doc_label[chains.owner], predictions, inherited_labels
    )
    return QualityModel(mean, std, *crf.fit(features, line_labels, chains, penalty))


def _iter_batches[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    for start in range(0, len(rows), _DOCUMENT_BATCH_SIZE):
        yield rows.slice(start, _DOCUMENT_BATCH_SIZE)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, crf.Chains]:
    feature_rows, line_counts = [], []
    for text in texts:
        lines = list(filter(None, map(str.strip, (text.as_py() or "").split("\n"))))
        feature_rows += map(_extract_line_features, lines)
        line_counts.append(len(lines))
    return np.array(feature_rows, float).reshape(-1, _N_FEATURES), crf.Chains(
        np.array(line_counts, int)
    )


def _extract_line_features(line: str) -> tuple[float, ...]:
    """Return language-independent surface features of a line. The first is its log length."""
    raw = line.encode()
    words = raw.split()
    upper_ratio, digit_ratio, punctuation_ratio, symbol_ratio = (
        (len(raw) - len(raw.translate(None, char_class))) / len(line)
        for char_class in _CHARACTER_CLASSES
    )
    return (
        math.log(len(line)),
        math.log(len(line) / len(words)),
        upper_ratio,
        digit_ratio,
        punctuation_ratio,
        symbol_ratio,
        math.sqrt(symbol_ratio),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 / len(words),
        1 - len(line) / len(raw),
        line[0].isupper(),
        line[-1] in ".?…。",
    )


def _add_neighbour_features(features: np.ndarray, chains: crf.Chains) -> np.ndarray:
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[chains.followers] = features[chains.followers - 1]
    next_features[chains.followers - 1] = features[chains.followers]
    return np.hstack(
        [np.ones((len(features), 1)), features, prev_features, next_features]
    )


def _length_weighted_mean(
    values: np.ndarray, line_features: np.ndarray, chains: crf.Chains
) -> np.ndarray:
    lengths = np.exp(line_features[:, 0]).round()
    return chains.sums(values * lengths) / np.maximum(chains.sums(lengths), 1)
