"""Streaming jobs replayed over the stored logs in three batches, with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from backissue.plans.links import NEW_ARTICLE_IDS_SQL
from backissue.sources.dataset import Dataset
from backissue.streaming.articles import ArticleMerge, NewArticleQueue
from backissue.streaming.listings import FetchLag, LinkSightings
from backissue.streaming.monitors import FetchHealth, LoadSessions
from backissue.streaming.replay import replay


def stream_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each new article in the link stream exactly once and return the queue."""
    dataset = Dataset(spark, data_dir)
    return replay(dataset, partial(NewArticleQueue, articles=dataset.read("articles")))


def stream_article_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each article's latest valid response from the stream and return the article table."""
    dataset = Dataset(spark, data_dir)
    return replay(
        dataset, partial(ArticleMerge, seed=dataset.parts("articles"))
    ).selectExpr(
        "obj_id",
        "migration_status",
        "response_id",
        "title",
        "date_modified",
        "authors",
        "process_status",
    )


def stream_link_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each article was first and last seen in each rubric in the listing stream."""
    return replay(Dataset(spark, data_dir), LinkSightings)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article endpoint failure rate and latency per 1-hour window (15-minute slide)."""
    return replay(Dataset(spark, data_dir), FetchHealth)


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the batch log stream per load run, splitting on inactivity gaps."""
    return replay(Dataset(spark, data_dir), LoadSessions)


def stream_fetch_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between each new article's listing and its first valid response."""
    dataset = Dataset(spark, data_dir)
    return replay(dataset, partial(FetchLag, articles=dataset.read("articles")))


STREAM_NEW_ARTICLES_SQL = NEW_ARTICLE_IDS_SQL

STREAM_LOAD_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, finished_at > lag(finished_at) OVER run + INTERVAL 300 SECONDS AS stalled
    FROM (SELECT DISTINCT * FROM batch_log) WINDOW run AS (PARTITION BY run_id ORDER BY finished_at)
),
numbered AS (
    SELECT *,
           count(*) FILTER (stalled) OVER (PARTITION BY run_id ORDER BY finished_at) AS session_no
    FROM marked
)
SELECT run_id, min(finished_at) AS first_finished_at, max(finished_at) AS last_finished_at,
       count(*) AS n_batches, sum(n_rows)::BIGINT AS n_done
FROM numbered GROUP BY run_id, session_no
"""
