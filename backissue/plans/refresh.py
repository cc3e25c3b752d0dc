"""Rubric, link and article loads, the full refresh cycle, and failure recovery scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.jobs import articles as article_jobs
from backissue.jobs import cycle
from backissue.jobs import links as link_jobs
from backissue.jobs import rubrics as rubric_jobs
from backissue.operators.articles import pending
from backissue.operators.links import collect_rubric_sets
from backissue.operators.ordered import OrderedGroups
from backissue.plans.fetching import EXAMPLE_API
from backissue.schemas import BOOLEAN, ERROR, LONG, SUCCESS, columns
from backissue.session import new_scratch_dir
from backissue.sources.api import ARTICLE, ContentApi
from backissue.sources.archive import Archive
from backissue.sources.dataset import Dataset
from backissue.sources.feeds import LandedFeed, LiveFeed
from backissue.sources.literals import create_literal_df
from backissue.sources.transport import ReplayTransport, Transport

_RESTART_SCHEMA = columns(
    cycle_id=LONG,
    n_live_at_stop=LONG,
    n_staged=LONG,
    published=BOOLEAN,
    n_live=LONG,
    live_cycle_id=LONG,
)


def refresh_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rubric table refreshed from the latest valid taxonomy document, if any."""
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics")
    rubric_jobs.refresh_rubrics(archive, dataset.read("taxonomy_responses"))
    return archive.rubrics.read()


def refresh_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link table refreshed from the latest cycle with links for a stored rubric."""
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics", "rubrics_objects")
    link_jobs.refresh_links(archive, dataset.read("listing_responses"))
    return archive.links.read()


def load_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue newly linked ids, load all pending rows and return the article table."""
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics_objects", "articles")
    article_jobs.load_articles(archive, LandedFeed(dataset))
    return archive.articles.read()


def drain_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending rows without enqueuing new ids and return the article table."""
    dataset = Dataset(spark, data_dir)
    articles = Archive.branch(dataset, "articles").articles
    article_jobs.drain_pending(articles, LandedFeed(dataset))
    return articles.read()


def refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all landed cycles and return each stage's outcome and resulting table row count."""
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics", "rubrics_objects", "articles")
    cycle.run_landed_cycles(archive, dataset)
    return archive.cycle_log.read().drop("reason", "elapsed_ms")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load into an empty archive and return the articles with their rubric counts."""
    archive = Archive(spark, new_scratch_dir(spark, "archive"))
    cycle.load_newest(archive, Dataset(spark, data_dir))
    linked = archive.articles.read().join(
        collect_rubric_sets(archive.links.read()), "obj_id"
    )
    return linked.selectExpr(
        "obj_id",
        "migration_status",
        "title",
        "url",
        "release_date",
        "cast(array_size(rubric_ids) AS bigint) AS n_rubrics",
    )


def batched_article_load(
    spark: SparkSession,
    data_dir: str,
    api: ContentApi = EXAMPLE_API,
    transport: Transport | None = None,
) -> DataFrame:
    """Load the full backlog and return the id range, status counts and progress per logged batch.

    If ``transport`` is omitted, API responses are replayed from the log in ``data_dir``.
    """
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics_objects", "articles")
    feed = LiveFeed(
        spark, f"{archive.location}/landing", api, transport or ReplayTransport(dataset)
    )
    article_jobs.load_articles(archive, feed, cycle_id=1)

    responses = feed.saved(ARTICLE).selectExpr("batch_id", "request_id AS obj_id")
    by_batch = responses.join(archive.articles.read(), "obj_id").groupBy("batch_id")
    batch_stats = by_batch.agg(
        F.min("obj_id").alias("first_id"),
        F.max("obj_id").alias("last_id"),
        F.count_if(F.col("migration_status") == SUCCESS).alias("n_success"),
        F.count_if(F.col("migration_status") == ERROR).alias("n_error"),
    )
    progress = OrderedGroups.of(feed.batches(), [], ["batch_id"]).scan(
        running={"n_done": "n_rows"}
    )
    return progress.rows.join(batch_stats, "batch_id").selectExpr(
        "batch_id AS batch_no",
        "first_id",
        "last_id",
        "n_rows",
        "n_success",
        "n_error",
        "n_done",
        "backlog",
    )


def resume_article_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate resuming an interrupted load and report which run fetched each backlog id.

    Run 1 saves half the responses and stops before merging. Run 2 resumes from the saved state
    alone and completes the load. Run 3 is a no-op. API responses are replayed from the log.
    """
    dataset = Dataset(spark, data_dir)
    archive = Archive.branch(dataset, "rubrics_objects", "articles")

    def open_feed() -> LiveFeed:
        return LiveFeed(
            spark, f"{archive.location}/landing", EXAMPLE_API, ReplayTransport(dataset)
        )

    article_jobs.enqueue_new_articles(archive)
    backlog = pending(archive.articles.read()).select("obj_id")
    open_feed().fetch(ARTICLE, backlog, cycle_id=1, max_requests=backlog.count() // 2)
    for run_id in (2, 3):
        article_jobs.load_articles(
            Archive(spark, archive.location), open_feed(), run_id
        )

    responses_by_id = (
        open_feed().saved(ARTICLE).groupBy(F.col("request_id").alias("obj_id"))
    )
    request_stats = responses_by_id.agg(
        F.expr("cast(min(cycle_id) AS int) AS fetched_in_run"),
        F.expr("count(*) AS n_requests"),
    )
    articles = archive.articles.read().select("obj_id", "migration_status", "title")
    return request_stats.join(articles, "obj_id")


def restart_link_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt each link refresh before publishing, rerun it and report the live table's state."""
    dataset = Dataset(spark, data_dir)
    location = Archive.branch(dataset, "rubrics", "rubrics_objects").location
    live_table = Archive(spark, location).links
    responses = dataset.read("listing_responses")
    report_rows = []
    for cycle_id in LandedFeed(dataset).cycle_ids():
        link_jobs.stage_links(Archive(spark, location), responses, cycle_id)
        n_live_at_stop = live_table.read().count()
        rerun = link_jobs.refresh_links(Archive(spark, location), responses, cycle_id)
        report_rows.append(
            {
                "cycle_id": cycle_id,
                "n_live_at_stop": n_live_at_stop,
                "n_staged": rerun.counts.get("n_links", 0),
                "published": rerun.published,
                "n_live": live_table.read().count(),
                "live_cycle_id": live_table.version().labels.get("cycle_id"),
            }
        )
    return create_literal_df(spark, report_rows, _RESTART_SCHEMA)
