"""Operators on the article table: work queue filters, nested JSON entries and type casting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.functions.strict_json import parse_entries, with_parsed_column
from backissue.functions.text import parse_boolean, parse_unsigned_int
from backissue.functions.times import parse_datetime, parse_release_date
from backissue.operators.links import article_links, new_article_ids
from backissue.schemas import ENTRY_FIELDS, ERROR, SUCCESS

_FLAG_COLUMNS = ("is_active", "is_announce", "is_paid", "spiegel")


def pending(articles: DataFrame) -> DataFrame:
    """Return the articles that were never attempted or have been requeued."""
    return articles.where("migration_status IS NULL")


def filter_loaded(articles: DataFrame) -> DataFrame:
    return articles.where(f"migration_status = '{SUCCESS}'")


def failed(articles: DataFrame) -> DataFrame:
    return articles.where(f"migration_status = '{ERROR}'")


def filter_released(articles: DataFrame) -> DataFrame:
    """Return the loaded articles with a valid release date, adding it as ``released_at``."""
    dated = filter_loaded(articles).withColumn(
        "released_at", parse_release_date("release_date")
    )
    return dated.where("released_at IS NOT NULL")


def backlog(links: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the ``obj_id`` of each pending or newly linked article for the next load to fetch."""
    return pending(articles).select("obj_id").union(new_article_ids(links, articles))


def find_refetch_candidates(
    articles: DataFrame, stored_links: DataFrame, landed_links: DataFrame
) -> DataFrame:
    """Return the loaded articles to refetch, with a ``reason`` based on stored and landed links.

    The reason is ``relisted`` if the article was listed after its last known change, and otherwise
    ``refiled`` if it is listed by a rubric that has no stored link to it.
    """
    links = stored_links.withColumn("is_stored", F.lit(True)).unionByName(
        landed_links, True
    )
    pairs = (
        article_links(links)
        .groupBy(F.col("object_id").alias("obj_id"), "rubric_id")
        .agg(
            F.max(parse_datetime("datetime")).alias("listed_at"),
            F.count("is_stored").alias("n_stored"),
        )
    )
    listing_stats = pairs.groupBy("obj_id").agg(
        F.max("listed_at").alias("listed_at"),
        F.expr("count_if(n_stored = 0) AS n_new_rubrics"),
    )
    last_modified = F.coalesce(
        parse_datetime("date_modified"), parse_release_date("release_date")
    )
    loaded = filter_loaded(articles).select("obj_id", last_modified.alias("known_at"))
    reason = (
        "if(listed_at > known_at, 'relisted', if(n_new_rubrics > 0, 'refiled', null))"
    )
    return (
        loaded.join(listing_stats, "obj_id")
        .withColumn("reason", F.expr(reason))
        .dropna(subset="reason")
    )


def with_entries(
    articles: DataFrame,
    column: str,
    fields: Sequence[str] | None = None,
    name: str = "entries",
) -> DataFrame:
    """Add a JSON column's entries with string fields, or null unless it is an array of objects."""
    return with_parsed_column(
        articles, name, parse_entries(column, fields or [*ENTRY_FIELDS[column]])
    )


def entries(
    articles: DataFrame,
    column: str,
    fields: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Explode a JSON column into ``obj_id``, ``extra_columns``, ``entry_no`` and entry fields."""
    exploded = with_entries(articles, column, fields).selectExpr(
        "obj_id", *extra_columns, "posexplode(entries) AS (entry_no, entry)"
    )
    return exploded.selectExpr("obj_id", *extra_columns, "entry_no", "entry.*")


def cast_columns(articles: DataFrame) -> DataFrame:
    """Cast string columns to their target types, listing failed casts in ``bad_columns``."""
    casts = {
        "release_date": parse_release_date("release_date"),
        "date_modified": parse_datetime("date_modified"),
        "index_priority": parse_unsigned_int(
            F.col("index_priority"), "int", max_digits=9
        ),
        **{column: parse_boolean(column) for column in _FLAG_COLUMNS},
    }
    for column, field_types in ENTRY_FIELDS.items():
        articles = with_entries(articles, column, name=f"{column}_entries")
        casts[column] = _cast_entries(f"{column}_entries", field_types)
    typed = articles.withColumns(
        {f"{name}_typed": value for name, value in casts.items()}
    )
    bad_columns_sql = ", ".join(
        f"if({name}_typed IS NULL AND {name} != 'null', '{name}', null)"
        for name in sorted(casts)
    )
    return typed.selectExpr(
        "obj_id",
        "title",
        *(f"{name}_typed AS {name}" for name in casts),
        f"array_compact(array({bad_columns_sql})) AS bad_columns",
    )


def _cast_entries(column: str, field_types: dict[str, str]) -> Column:
    def cast_entry(entry: Column) -> Column:
        return F.struct(
            *(
                (
                    entry[name]
                    if dtype == "string"
                    else parse_unsigned_int(entry[name], dtype)
                ).alias(name)
                for name, dtype in field_types.items()
            )
        )

    return F.transform(column, cast_entry)
