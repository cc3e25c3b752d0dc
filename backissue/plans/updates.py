"""Article response parsing and strategies for merging responses into the article table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.jobs.articles import apply_updates, retry_failed, upsert_modified
from backissue.operators import records
from backissue.operators.articles import find_refetch_candidates
from backissue.operators.joins import lookup_join
from backissue.operators.links import get_linked_article_ids, extract_links
from backissue.operators.ordered import OrderedGroups, with_row_number
from backissue.operators.responses import (
    RESPONSE_ORDER,
    deduplicate_responses,
    get_latest_responses,
    deduplicate_response_metadata,
)
from backissue.schemas import PAYLOAD_COLUMNS
from backissue.session import checkpoint
from backissue.sources.archive import Archive
from backissue.sources.dataset import Dataset


def parse_article_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse article responses into string columns, marking any but a JSON object as an error."""
    responses = deduplicate_responses(
        Dataset(spark, data_dir).read("article_responses")
    )
    parsed = records.with_payload_columns(
        records.key_by_payload_id(records.with_document(responses))
    )
    return parsed.selectExpr(
        "response_id", "obj_id", *PAYLOAD_COLUMNS, "migration_status"
    )


def parse_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and status of each article response, without the payload columns."""
    responses = Dataset(spark, data_dir).read("article_responses")
    parsed = records.key_by_payload_id(records.with_document(responses, columns=()))
    return deduplicate_response_metadata(
        parsed.select("response_id", "request_id", "obj_id", "migration_status")
    )


def project_article_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article columns from the latest response for each requested article."""
    latest = get_latest_responses(Dataset(spark, data_dir).read("article_responses"))
    parsed = records.with_payload_columns(
        records.key_by_request_id(records.with_document(latest))
    )
    return parsed.selectExpr("obj_id", *PAYLOAD_COLUMNS, "migration_status")


def json_field_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every top-level response field in storage format, including those the loader drops."""
    responses = deduplicate_responses(
        Dataset(spark, data_dir).read("article_responses")
    )
    return records.explode_field_values(responses).select(
        "response_id", "field_name", "value"
    )


def canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article response as compact JSON with sorted keys, or null if not strict JSON."""
    responses = deduplicate_responses(
        Dataset(spark, data_dir).read("article_responses")
    )
    return records.with_canonical_body(responses).select("response_id", "body")


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full response log as updates and return the article table."""
    dataset = Dataset(spark, data_dir)
    articles = Archive.branch(dataset, "articles").articles
    apply_updates(articles, dataset.read("article_responses"))
    return articles.read()


def unmatched_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses whose key is null or matches no stored or linked article."""
    dataset = Dataset(spark, data_dir)
    linked_ids = get_linked_article_ids(dataset.read("rubrics_objects"))
    known_ids = dataset.read("articles").select("obj_id").union(linked_ids)
    updates = checkpoint(parse_with_status(spark, data_dir))
    unmatched = lookup_join(
        updates, known_ids, "obj_id", "left_anti", spread_by="response_id"
    )
    return unmatched.select(updates.columns)


def retry_failed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry failed articles and return them with their attempt counts."""
    dataset = Dataset(spark, data_dir)
    articles = Archive.branch(dataset, "articles").articles
    _, attempts = retry_failed(articles, dataset.read("article_responses"))
    return attempts.join(articles.read(), "obj_id").selectExpr(
        "obj_id",
        "migration_status",
        "n_attempts",
        "response_id",
        "title",
        "url",
        "date_modified",
        "process_status",
    )


def upsert_modified_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and modified articles and return the table with each row's merge outcome."""
    dataset = Dataset(spark, data_dir)
    articles = Archive.branch(dataset, "articles").articles
    _, outcomes = upsert_modified(articles, dataset.read("article_responses"))
    merged = articles.read().join(outcomes, "obj_id", "left")
    return merged.selectExpr(
        "obj_id",
        "nvl(outcome, 'kept') AS outcome",
        "migration_status",
        "title",
        "date_modified",
        "is_active",
        "uannounce",
        "process_status",
    )


def refetch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the loaded articles whose listings suggest they were modified, most likely first."""
    dataset = Dataset(spark, data_dir)
    landed_links = extract_links(dataset.read("listing_responses"))
    candidates = find_refetch_candidates(
        dataset.read("articles"), dataset.read("rubrics_objects"), landed_links
    )
    with_sort_keys = candidates.selectExpr(
        "*",
        "reason != 'relisted' AS is_refiled",
        "listed_at IS NULL AS is_undated",
        "TIMESTAMP_NTZ'2000-01-01' - nvl(listed_at, TIMESTAMP_NTZ'2000-01-01') AS age",
    )
    ranked = with_row_number(
        checkpoint(with_sort_keys), ["is_refiled", "is_undated", "age", "obj_id"]
    )
    return ranked.select(
        "obj_id", "seq_no", "reason", "known_at", "listed_at", "n_new_rubrics"
    )


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid responses that differ from the article's previous one, with changed columns."""
    valid_docs = records.parse_valid_documents(
        Dataset(spark, data_dir).read("article_responses")
    )
    # Compare a 64-bit hash of each value to avoid shuffling the full text.
    hashes = F.transform(records.payload_values(), lambda value: F.xxhash64(value))
    versions = valid_docs.select(
        F.expr("request_id AS obj_id"), *RESPONSE_ORDER, hashes.alias("hashes")
    )
    history = OrderedGroups.of(
        checkpoint(deduplicate_response_metadata(versions)), ["obj_id"], RESPONSE_ORDER
    )
    lagged = history.scan(
        previous={"previous_response_id": "response_id", "before": "hashes"}
    )
    revisions = lagged.where("hashes != before").scan(running={"revision_no": "1"})
    return revisions.rows.selectExpr(
        "response_id",
        "obj_id",
        "cast(revision_no AS int)",
        "previous_response_id",
        "fetched_at",
        f"sort_array(filter(array{PAYLOAD_COLUMNS}, (name, i) -> hashes[i] != before[i]))"
        " AS changed_columns",
    )
