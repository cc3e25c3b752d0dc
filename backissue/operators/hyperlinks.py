"""Extract and resolve hyperlinks between articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.functions.text import extract_hrefs, normalize_url
from backissue.operators.joins import lookup_join
from backissue.session import checkpoint

# Placeholder for the base URL of the site that publishes the articles.
EXAMPLE_SITE = "https://news.example"


def resolve_hyperlinks(articles: DataFrame, base_url: str) -> DataFrame:
    """Return one row per hyperlink: ``obj_id``, ``link_no``, ``target_url`` and ``target_id``.

    ``target_id`` is the smallest id among the articles with that URL, or null if there are none.
    """
    hrefs = articles.select(
        "obj_id", F.posexplode(extract_hrefs("full_text")).alias("position", "href")
    )
    links = hrefs.select(
        "obj_id",
        F.expr("position + 1 AS link_no"),
        normalize_url("href", base_url).alias("target_url"),
    )
    url_lookup = articles.groupBy(F.expr("url AS target_url")).agg(
        F.expr("min(obj_id) AS target_id")
    )
    return lookup_join(
        checkpoint(links), url_lookup, "target_url", "left", spread_by="obj_id"
    )


def build_hyperlink_edges(articles: DataFrame, base_url: str) -> DataFrame:
    """Return the distinct ``source`` and ``target`` ids of links between different articles."""
    cross_links = resolve_hyperlinks(articles, base_url).where("obj_id != target_id")
    return cross_links.selectExpr("obj_id AS source", "target_id AS target").distinct()
