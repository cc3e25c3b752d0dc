"""Individual load steps on the stored tables, each runnable in isolation for inspection."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.jobs.articles import enqueue_new_articles
from backissue.jobs.links import refresh_links, stage_links
from backissue.jobs.publishing import publish_if_valid
from backissue.operators import keyed
from backissue.operators.articles import pending
from backissue.operators.links import extract_links, get_latest_listings
from backissue.operators.responses import deduplicate_responses
from backissue.schemas import SUCCESS
from backissue.sources.archive import Archive
from backissue.sources.dataset import Dataset

_KEY_COLUMNS = {
    "rubrics": ["id"],
    "rubrics_objects": ["rubric_id", "object_id"],
    "articles": ["obj_id"],
}


def scan_table(spark: SparkSession, data_dir: str, status: str = SUCCESS) -> DataFrame:
    """Select the headlines of articles with the given status using a parameterized SQL query."""
    return Dataset(spark, data_dir).sql(
        "SELECT obj_id, title, url, release_date FROM {articles} WHERE migration_status = :status",
        status=status,
    )


def project_rubric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rubric ids to fetch listings for, including roots, with stored link counts."""
    dataset = Dataset(spark, data_dir)
    link_counts = (
        dataset.read("rubrics_objects").groupBy(F.col("rubric_id").alias("id")).count()
    )
    rubrics_with_counts = dataset.read("rubrics").join(link_counts, "id", "left")
    return rubrics_with_counts.selectExpr("id", "nvl(count, 0) AS n_links")


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored articles that are pending. Failed articles are excluded."""
    return pending(Dataset(spark, data_dir).read("articles"))


def count_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored articles that are pending."""
    return filter_pending(spark, data_dir).selectExpr("count(*) AS n_pending")


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the three tables. Links are keyed by rubric and object."""
    dataset = Dataset(spark, data_dir)
    reports = (
        keyed.key_violations(dataset.read(table), key_columns).selectExpr(
            f"'{table}' AS table_name",
            f"array({', '.join(key_columns)}) AS key",
            "n_rows",
        )
        for table, key_columns in _KEY_COLUMNS.items()
    )
    return reduce(DataFrame.union, reports)


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article table, creating an empty one if it does not exist."""
    articles = Archive.branch(Dataset(spark, data_dir), "articles").articles
    articles.create_if_absent()
    return articles.read()


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a pending, key-only row for each newly linked article and return the article table."""
    archive = Archive.branch(Dataset(spark, data_dir), "rubrics_objects", "articles")
    enqueue_new_articles(archive)
    return archive.articles.read()


def reset_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restage links after an aborted attempt left stale rows, and return the newly staged links."""
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics", "rubrics_objects")
    responses = dataset.read("listing_responses")
    aborted_attempt = stage_links(archive, responses)
    return archive.links.read_parts(
        stage_links(archive, responses, aborted_attempt.cycle_id).part
    )


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append links from all landed listings, including duplicate links, and return the table."""
    dataset = Dataset(spark, data_dir)
    links = Archive.branch(dataset, "rubrics_objects").links
    links.append(
        extract_links(deduplicate_responses(dataset.read("listing_responses")))
    )
    return links.read()


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table overwritten from the latest listings, including unknown rubrics."""
    dataset = Dataset(spark, data_dir)
    links = Archive.branch(dataset, "rubrics_objects").links
    cycle_id, responses = get_latest_listings(dataset.read("listing_responses"))
    publish_if_valid(links, links.stage(extract_links(responses)), cycle_id=cycle_id)
    return links.read()


def guard_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table refreshed from the last cycle, or unchanged if it yields no links."""
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics", "rubrics_objects")
    responses = dataset.read("listing_responses")
    refresh_links(archive, responses, responses.agg(F.max("cycle_id")).first()[0])
    return archive.links.read()


SCAN_TABLE_SQL = """
SELECT obj_id, title, url, release_date FROM articles WHERE migration_status = 'success'
"""

PROJECT_RUBRIC_IDS_SQL = """
SELECT id, count(rubric_id) AS n_links
FROM rubrics LEFT JOIN rubrics_objects ON rubric_id = id GROUP BY id
"""

FILTER_PENDING_SQL = "SELECT * FROM articles WHERE migration_status IS NULL"

COUNT_PENDING_SQL = (
    "SELECT count(*) AS n_pending FROM articles WHERE migration_status IS NULL"
)

KEY_VIOLATIONS_SQL = """
SELECT table_name, key, count(*) AS n_rows FROM (
    SELECT 'rubrics' AS table_name, [id] AS key FROM rubrics
    UNION ALL SELECT 'rubrics_objects', [rubric_id, object_id] FROM rubrics_objects
    UNION ALL SELECT 'articles', [obj_id] FROM articles
)
GROUP BY table_name, key HAVING count(*) > 1 OR list_count(key) < len(key)
"""

ENSURE_TABLE_SQL = "SELECT * FROM articles"

INSERT_IF_ABSENT_SQL = """
SELECT * FROM articles
UNION ALL BY NAME
(SELECT object_id AS obj_id FROM rubrics_objects WHERE kind = 'article' AND object_id IS NOT NULL
 EXCEPT SELECT obj_id FROM articles)
"""
