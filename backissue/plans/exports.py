"""Exports of loaded articles for analytics and search indexing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.functions.times import parse_datetime
from backissue.jobs import exports
from backissue.operators.articles import filter_loaded
from backissue.operators.joins import lookup_join
from backissue.operators.links import article_links
from backissue.plans.dialect import valid_datetime_sql
from backissue.session import new_scratch_dir
from backissue.sources.dataset import Dataset

# Source fields for the key, label and type of each kind of entry.
_ENTRY_SUMMARY_FIELDS = {
    "authors": ("id", "name", "link_kind_name"),
    "images": ("src", "source", "type"),
    "links": ("id", "title", "type"),
    "projects": ("id", "title", "null"),
}


def typed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded articles as a typed, nested table that reports values that fail conversion."""
    articles = Dataset(spark, data_dir).read("articles")
    return exports.export_typed_articles(
        articles, new_scratch_dir(spark, "typed-articles")
    )


def normalize_article_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export author, image, link and project tables and return each entry's key, label and type."""
    articles = Dataset(spark, data_dir).read("articles")
    tables = exports.export_entry_tables(articles, new_scratch_dir(spark, "entries"))
    summaries = (
        tables[column]
        .selectExpr("obj_id", f"'{column}'", "entry_no", *fields)
        .toDF(
            "obj_id",
            "column_name",
            "entry_no",
            "entry_key",
            "entry_label",
            "entry_type",
        )
        for column, fields in _ENTRY_SUMMARY_FIELDS.items()
    )
    return reduce(DataFrame.union, summaries)


def export_article_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export loaded but unindexed articles as JSON Lines for search indexing and read them back."""
    dataset = Dataset(spark, data_dir)
    documents = exports.export_search_documents(
        dataset.read("articles"),
        dataset.read("rubrics_objects"),
        new_scratch_dir(spark, "search-export"),
    )
    return documents.withColumnRenamed("full-text", "full_text")


def article_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded article with its rubric ids and titles, and when it was first listed."""
    dataset = Dataset(spark, data_dir)
    rubrics = dataset.read("rubrics").selectExpr(
        "id AS rubric_id", "nvl(title, '') AS rubric_title"
    )
    links = article_links(dataset.read("rubrics_objects"))
    links_with_titles = lookup_join(links, rubrics, "rubric_id", spread_by="object_id")
    rubrics_by_article = links_with_titles.groupBy(
        F.col("object_id").alias("obj_id")
    ).agg(
        F.expr("sort_array(collect_set(struct(rubric_id, rubric_title))) AS rubrics"),
        F.min(parse_datetime("datetime")).alias("first_listed_at"),
    )
    return (
        filter_loaded(dataset.read("articles"))
        .join(rubrics_by_article, "obj_id", "left")
        .selectExpr(
            "obj_id",
            "title",
            "url",
            "nvl(rubrics.rubric_id, array()) AS rubric_ids",
            "nvl(rubrics.rubric_title, array()) AS rubric_titles",
            "first_listed_at",
        )
    )


ARTICLE_CATALOG_SQL = f"""
WITH filed AS (
    SELECT object_id, id, coalesce(title, '') AS name,
           min({valid_datetime_sql("datetime")}) AS since
    FROM rubrics_objects JOIN rubrics ON id = rubric_id WHERE kind = 'article' GROUP BY ALL
)
SELECT obj_id, title, url,
       coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS rubric_ids,
       coalesce(list(name ORDER BY id) FILTER (id IS NOT NULL), []) AS rubric_titles,
       min(since) AS first_listed_at
FROM articles LEFT JOIN filed ON object_id = obj_id
WHERE migration_status = 'success' GROUP BY obj_id, title, url
"""
