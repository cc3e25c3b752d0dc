"""Extract rubric-to-object links from listings, then filter, diff and deduplicate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue import schemas
from backissue.functions.strict_json import parse_entries, with_parsed_column
from backissue.functions.times import parse_datetime
from backissue.operators.responses import (
    deduplicate_responses,
    find_latest_cycle_id,
    filter_by_cycle,
)

# The fields of a listing element.
_ELEMENT_FIELDS = ("id", "datetime", "kind")


def parse_listings(
    responses: DataFrame, fields: Sequence[str] = _ELEMENT_FIELDS
) -> DataFrame:
    """Replace ``body`` with parsed ``elements``, or null unless it is an array of objects only."""
    return with_parsed_column(
        responses, "elements", parse_entries("body", fields)
    ).drop("body")


def explode_listings(listings: DataFrame) -> DataFrame:
    """Explode parsed listings into one link per element, with ``element_no`` and response columns."""
    elements = listings.selectExpr("*", "posexplode(elements) AS (element_no, element)")
    links = elements.select("*", "element.*").drop("elements", "element")
    return links.withColumnsRenamed({"request_id": "rubric_id", "id": "object_id"})


def extract_links(responses: DataFrame) -> DataFrame:
    """Extract the links from listing responses. Duplicate responses produce duplicate links."""
    return explode_listings(parse_listings(responses))


def extract_article_links(responses: DataFrame) -> DataFrame:
    """Extract the article links from listing responses, without their ``datetime``."""
    return article_links(explode_listings(parse_listings(responses, ("id", "kind"))))


def get_latest_listings(responses: DataFrame) -> tuple[int | None, DataFrame]:
    """Return the id and deduplicated responses of the latest cycle that has any links."""
    cycle_id = find_latest_cycle_id(responses, extract_links(responses))
    return cycle_id, deduplicate_responses(filter_by_cycle(responses, cycle_id))


def get_valid_rubric_ids(listings: DataFrame) -> DataFrame:
    """Return the ``rubric_id`` of each rubric whose parsed listings are all well-formed."""
    by_rubric = listings.groupBy(F.col("request_id").alias("rubric_id"))
    validity = by_rubric.agg(F.expr("every(elements IS NOT NULL) AS is_sound"))
    return validity.where("is_sound").select("rubric_id")


def article_links(links: DataFrame) -> DataFrame:
    """Return the links that reference an article. Other object kinds have separate id spaces."""
    return links.where("kind = 'article' AND object_id IS NOT NULL")


def get_rubric_article_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``rubric_id`` and article ``obj_id``."""
    return (
        article_links(links).selectExpr("rubric_id", "object_id AS obj_id").distinct()
    )


def collect_rubric_sets(links: DataFrame) -> DataFrame:
    """Return each linked article's ``obj_id`` with its sorted, distinct ``rubric_ids``."""
    by_article = article_links(links).groupBy(F.col("object_id").alias("obj_id"))
    return by_article.agg(F.expr("sort_array(collect_set(rubric_id)) AS rubric_ids"))


def get_linked_article_ids(links: DataFrame) -> DataFrame:
    """Return the distinct ``obj_id`` values of the linked articles."""
    return article_links(links).selectExpr("object_id AS obj_id").distinct()


def new_article_ids(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the ``obj_id`` of each linked article that is not yet stored with any status."""
    return get_linked_article_ids(links).join(articles, "obj_id", "left_anti")


def diff_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the links whose row count differs between two snapshots."""
    columns = schemas.LINKS.names
    combined = old.selectExpr(*columns, "false AS is_new").union(
        new.selectExpr(*columns, "true AS is_new")
    )
    counts = combined.groupBy(*columns).agg(
        F.expr("count_if(NOT is_new) AS n_old"), F.expr("count_if(is_new) AS n_new")
    )
    return counts.where("n_old != n_new").withColumn(
        "change_type",
        F.expr(
            "CASE 0 WHEN n_old THEN 'added' WHEN n_new THEN 'removed' ELSE 'recounted' END"
        ),
    )


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Keep one link per rubric and object, with the original row count in ``n_copies``.

    Prefer article links, then links with a valid timestamp, then the latest timestamp.
    """
    has_valid_datetime = parse_datetime("datetime").isNotNull()
    priority = F.struct(
        F.expr("kind <=> 'article'"), has_valid_datetime, "datetime", "kind"
    )
    pairs = links.groupBy("rubric_id", "object_id").agg(
        F.max(priority).alias("best"), F.count("*").alias("n_copies")
    )
    return pairs.select(
        "rubric_id", "object_id", "best.datetime", "best.kind", "n_copies"
    )
