"""Query plans for the hyperlink graph of loaded articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.operators.articles import filter_loaded
from backissue.operators.graph import connected_components, page_rank
from backissue.operators.hyperlinks import (
    EXAMPLE_SITE,
    build_hyperlink_edges,
    resolve_hyperlinks,
)
from backissue.sources.dataset import Dataset


def resolve_inline_links(
    spark: SparkSession, data_dir: str, site: str = EXAMPLE_SITE
) -> DataFrame:
    """Classify inline links as resolved, missing (target not loaded) or foreign (external)."""
    links = resolve_hyperlinks(
        filter_loaded(Dataset(spark, data_dir).read("articles")), site
    )
    outcome = (
        F.when(F.isnotnull("target_id"), "resolved")
        .when(F.col("target_url").startswith(f"{site}/"), "missing")
        .otherwise("foreign")
    )
    return links.select(
        "obj_id", "link_no", "target_url", "target_id", outcome.alias("outcome")
    )


def article_link_rank(
    spark: SparkSession, data_dir: str, site: str = EXAMPLE_SITE
) -> DataFrame:
    """Compute each loaded article's in-degree, out-degree and PageRank after 20 iterations."""
    return page_rank(*_build_hyperlink_graph(spark, data_dir, site)).withColumnRenamed(
        "node", "obj_id"
    )


def article_link_groups(
    spark: SparkSession, data_dir: str, site: str = EXAMPLE_SITE
) -> DataFrame:
    """Assign each loaded article to its weakly connected component in the hyperlink graph."""
    return connected_components(
        *_build_hyperlink_graph(spark, data_dir, site)
    ).withColumnRenamed("node", "obj_id")


def _build_hyperlink_graph(
    spark: SparkSession, data_dir: str, site: str
) -> tuple[DataFrame, DataFrame]:
    articles = filter_loaded(Dataset(spark, data_dir).read("articles"))
    return articles.selectExpr("obj_id AS node"), build_hyperlink_edges(articles, site)


RESOLVE_INLINE_LINKS_SQL = f"""
WITH loaded AS (
    SELECT obj_id, url, regexp_extract_all(full_text, 'href="([^"?#]*)[^"]*"', 1) AS hrefs
    FROM articles WHERE migration_status = 'success'
),
found AS (
    SELECT obj_id, generate_subscripts(hrefs, 1)::INTEGER AS link_no,
           regexp_replace(unnest(hrefs), '^/', '{EXAMPLE_SITE}/') AS target_url
    FROM loaded
)
SELECT found.*, target_id,
       CASE WHEN target_id IS NOT NULL THEN 'resolved'
            WHEN starts_with(target_url, '{EXAMPLE_SITE}/') THEN 'missing'
            ELSE 'foreign' END AS outcome
FROM found LEFT JOIN (SELECT url, min(obj_id) AS target_id FROM loaded GROUP BY url)
  ON url = target_url
"""
