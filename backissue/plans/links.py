"""Query plans for rubric-to-object links: new articles, snapshot diffs and listing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue import schemas
from backissue.jobs.link_log import extend_link_log
from backissue.jobs.links import build_keyed_links, refresh_sound_rubrics
from backissue.operators import links
from backissue.operators.joins import lookup_join
from backissue.operators.periods import presence_periods
from backissue.operators.responses import deduplicate_responses
from backissue.plans.dialect import valid_datetime_sql
from backissue.session import checkpoint, new_scratch_dir, spool
from backissue.sources.archive import Archive
from backissue.sources.dataset import Dataset


def new_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linked articles that are not stored yet."""
    data = Dataset(spark, data_dir)
    new_ids = links.new_article_ids(data.read("rubrics_objects"), data.read("articles"))
    return new_ids.toDF("object_id")


def filter_article_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links that reference an article."""
    return links.article_links(Dataset(spark, data_dir).read("rubrics_objects"))


def distinct_object_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of linked articles across all rubrics."""
    stored_links = Dataset(spark, data_dir).read("rubrics_objects")
    return links.get_linked_article_ids(stored_links).toDF("object_id")


def parse_array_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing response into an array of elements, empty if the body is invalid."""
    responses = deduplicate_responses(
        Dataset(spark, data_dir).read("listing_responses")
    )
    return links.parse_listings(responses).selectExpr(
        "response_id",
        "request_id",
        "elements IS NOT NULL AS is_well_formed",
        "nvl(elements, array()) AS elements",
    )


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all landed listings into a link log partitioned by cycle, and read it back."""
    responses = Dataset(spark, data_dir).read("listing_responses")
    return extend_link_log(responses, new_scratch_dir(spark, "link-log")).links()


def merge_links_keep_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refreshed link table, keeping existing links for rubrics whose listing failed."""
    data = Dataset(spark, data_dir)
    archive = Archive.branch(data, "rubrics_objects")
    _, refreshed = refresh_sound_rubrics(archive, data.read("listing_responses"))
    origins = refreshed.selectExpr("rubric_id", "'fresh' AS origin")
    merged = lookup_join(
        archive.links.read(), origins, "rubric_id", "left", spread_by="object_id"
    )
    return merged.selectExpr(*schemas.LINKS.names, "nvl(origin, 'kept') AS origin")


def link_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diff from the stored links to those of the latest cycle that has links."""
    data = Dataset(spark, data_dir)
    cycle_id, responses = links.get_latest_listings(data.read("listing_responses"))
    changes = links.diff_links(
        data.read("rubrics_objects"), links.extract_links(responses)
    )
    # If no cycle has links, the refresh leaves the table unchanged, so report no deletions.
    return changes.limit(0) if cycle_id is None else changes


def delisted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored articles that the source has delisted. Loads never delete these.

    A delisted article has stored links but appears in none of the latest listings. It is excluded
    if any of its rubrics has a failed or missing listing, since its absence is then inconclusive.
    """
    data = Dataset(spark, data_dir)
    _, responses = links.get_latest_listings(data.read("listing_responses"))
    listings = checkpoint(links.parse_listings(responses, ["id", "kind"]))
    valid_rubrics, _ = spool(
        links.get_valid_rubric_ids(listings).withColumn("is_sound", F.lit(True))
    )

    stored_pairs = links.get_rubric_article_pairs(data.read("rubrics_objects"))
    listed_ids = links.get_linked_article_ids(links.explode_listings(listings))
    by_article = lookup_join(
        stored_pairs, valid_rubrics, "rubric_id", "left", spread_by="obj_id"
    ).groupBy("obj_id")
    counts = by_article.agg(
        F.expr("count(*) AS n_rubrics"), F.expr("count(is_sound) AS n_sound")
    )
    delisted_ids = counts.where("n_sound = n_rubrics").join(
        listed_ids, "obj_id", "left_anti"
    )
    delisted = data.read("articles").join(delisted_ids, "obj_id")
    return delisted.select("obj_id", "migration_status", "title", "url", "n_rubrics")


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each article was listed in each rubric.

    A cycle with no links is treated as an outage, not a snapshot, and does not close any period.
    """
    responses = Dataset(spark, data_dir).read("listing_responses")
    listed_links = links.explode_listings(
        links.parse_listings(responses, ["id", "kind"])
    )
    # Keep non-article links with a null id so that their cycle still counts as a snapshot.
    snapshot_links = listed_links.selectExpr(
        "cycle_id", "rubric_id", "if(kind = 'article', object_id, null) AS object_id"
    )
    snapshot_links, _ = spool(snapshot_links)
    article_links = snapshot_links.where("object_id IS NOT NULL")
    return presence_periods(article_links, snapshot_links, ["rubric_id", "object_id"])


def keyed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the link table so that ``(rubric_id, object_id)`` is a unique key."""
    stored_links = Dataset(spark, data_dir).read("rubrics_objects")
    return build_keyed_links(stored_links, new_scratch_dir(spark, "keyed-links")).read()


FILTER_ARTICLE_LINKS_SQL = """
SELECT * FROM rubrics_objects WHERE kind = 'article' AND object_id IS NOT NULL
"""

DISTINCT_OBJECT_IDS_SQL = f"SELECT DISTINCT object_id FROM ({FILTER_ARTICLE_LINKS_SQL})"

NEW_ARTICLE_IDS_SQL = f"{DISTINCT_OBJECT_IDS_SQL} EXCEPT SELECT obj_id FROM articles"

KEYED_LINKS_SQL = f"""
SELECT *, count(*) OVER pair AS n_copies FROM rubrics_objects WHERE object_id IS NOT NULL
WINDOW pair AS (PARTITION BY rubric_id, object_id)
QUALIFY 1 = row_number() OVER (
    pair ORDER BY kind IS DISTINCT FROM 'article', {valid_datetime_sql("datetime")} IS NULL,
                  datetime DESC NULLS LAST, kind DESC NULLS LAST)
"""
