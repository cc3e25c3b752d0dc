"""Queries that run each corpus operator on a directory of tables and return its full result."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.llm import pieces
from backissue.llm.jaccard import cluster_near_duplicates
from backissue.llm.katz import fit_katz
from backissue.llm.quality import QualityModel, fit_quality_model
from backissue.llm.secret_scan import LEXED_KIND, PATTERNS, find_secrets
from backissue.llm.sharding import assign_shards, build_uniform_topology, shard_for_key
from backissue.llm.tag_paths import extract_main_text
from backissue.llm.voronoi import top_k_inner_products
from backissue.llm.warc import WebArchive
from backissue.llm.winnowing import find_contamination
from backissue.session import new_scratch_dir

MIN_QUALITY = 0.3
N_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of regex matches.

    A regex span covers the full match, so an assignment's span starts at the variable name.
    """
    kinds = F.lit([*PATTERNS, LEXED_KIND])

    def to_match_span(finding: Column) -> Column:
        rank = F.array_position(kinds, finding["kind"])
        fields = {
            "start": finding["match_start"],
            "rank": rank,
            "end": finding["end"],
            "kind": finding["kind"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(findings: Column) -> Column:
        matches = F.sort_array(F.transform(findings, to_match_span))
        spans = F.transform(
            matches, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_findings(kind: str) -> Column:
        findings = F.filter("found", lambda finding: finding["kind"] == kind)
        return F.size(findings).cast("long").alias(f"n_{kind}")

    docs_df = read_table(spark, data_dir, "documents")
    regex_findings = F.filter("found", lambda finding: finding["kind"] != LEXED_KIND)
    return docs_df.select("doc_id", find_secrets("text").alias("found")).select(
        "doc_id",
        *map(count_findings, PATTERNS),
        F.sha2(format_spans(regex_findings), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a Katz bigram model fitted on 6/7 of the texts."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    model = fit_katz(
        docs_df.where(~is_held_out), new_scratch_dir(spark, "language-model"), order=2
    )
    return model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), n_words=3, min_percent=90
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, after quantizing to 1/64."""
    is_finite = "forall(embedding, x -> nvl(abs(double(x)) < double('inf'), false))"
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .where(is_finite)
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS vector"
        )
    )
    return top_k_inner_products(vectors_df.where("vec_id % 20 = 0"), vectors_df, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards in two regions, and report their shard after adding a ninth."""
    doc_sizes_df = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    assignments_df = assign_shards(doc_sizes_df, build_uniform_topology(N_SHARDS))
    return assignments_df.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_topology(N_SHARDS + 1))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is at least ``MIN_QUALITY``."""
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    scores_df = quality_model(docs_df, labels_df).score(docs_df)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", predicted
    )


def quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Fit a quality model on 4/5 of the labels, holding out the rest for evaluation."""
    return fit_quality_model(docs_df, labels_df.where(~_label_is_held_out()))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, then look up every URL in the index and read its records back."""
    pages_df = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_scratch_dir(spark, "web-archive"))
    archive.write(pages_df)
    records_df = archive.read(archive.find(pages_df))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the 32,000-piece model and decode it again."""
    encoded_df = pieces.encode(read_table(spark, data_dir, "documents"), piece_model())
    return with_digests(encoded_df).drop("ids")


def piece_model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Add the token count and SHA-256 digests of ``ids`` (little-endian uint32) and decoded text."""

    @F.arrow_udf("string")
    def hash_ids(rows: pa.Array) -> pa.Array:
        digests = [
            hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
            for row in rows
        ]
        return pa.array(digests, pa.string())

    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_ids("ids").alias("ids_sha256"),
        F.sha2(pieces.decode("ids", piece_model()), 256).alias("decoded_sha256"),
        "ids",
    )


def _label_is_held_out() -> Column:
    return _assign_fold(5) == 0


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
