"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, and empty input produces empty output.
Quality filtering is applied per row. Near-duplicate and contaminated documents are removed by ID,
so different texts that share an ID are removed together. Rows with the same ID and text are
deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.llm import pieces
from backissue.llm.jaccard import cluster_near_duplicates
from backissue.llm.queries import (
    MIN_QUALITY,
    piece_model,
    quality_model,
    read_table,
    with_digests,
)
from backissue.llm.removal import remove_documents, deduplicate_documents
from backissue.llm.scratch import materialize
from backissue.llm.secret_scan import redacted
from backissue.llm.winnowing import find_contamination


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents below the quality threshold, including null and blank texts."""
    model = quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score_of("text") >= MIN_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    clusters_df = cluster_near_duplicates(docs, n_words=5, min_percent=80)
    return deduplicate_documents(
        remove_documents(docs, clusters_df.where("doc_id != component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return remove_documents(docs, contamination_df.where("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    redacted_df = docs.withColumn("text", redacted("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the IDs and the decoded text."""
    # Materialize first: assembling and decoding IDs in one task needs two Python workers per core.
    return with_digests(materialize(pieces.encode(docs, piece_model())).rows)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediates to Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return STAGES[-1][1](spark, docs, sf_dir)
