"""Data quality checks for the archive: completeness, consistency and source reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.operators import records
from backissue.operators.articles import filter_loaded, with_entries
from backissue.operators.keyed import top_per_key
from backissue.operators.links import (
    article_links,
    get_rubric_article_pairs,
    collect_rubric_sets,
)
from backissue.operators.responses import (
    get_latest_responses,
    deduplicate_response_metadata,
)
from backissue.plans.dialect import ARTICLE_PAIRS_CTE
from backissue.schemas import PAYLOAD_COLUMNS, SUCCESS, api_field, text_columns
from backissue.sources.dataset import Dataset
from backissue.sources.literals import create_literal_df


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles for every combination of the three statuses, including all subtotals.

    ``rolled_up`` is a bitmask of the aggregated statuses: load (4), processing (2), indexing (1).
    """
    status_cols = ["migration_status", "process_status", "elastic_status"]
    counts = Dataset(spark, data_dir).read("articles").groupBy(status_cols).count()
    cube = counts.cube(status_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("count").alias("n_articles"),
    )
    return cube.select("rolled_up", *status_cols, "n_articles")


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dangling references and unreferenced ids across the rubric, link and article tables."""
    data = Dataset(spark, data_dir)
    rubrics = data.read("rubrics")
    links = data.read("rubrics_objects")

    parents = rubrics.selectExpr("id AS parent_id", "true AS has_parent")
    stored_rubrics = rubrics.join(parents, "parent_id", "left").selectExpr(
        "id",
        "true AS is_stored",
        "parent_id IS NOT NULL AND has_parent IS NULL AS is_orphan",
    )
    by_rubric = links.groupBy(F.col("rubric_id").alias("id")).agg(
        F.expr("count(*) AS n_links"),
        F.expr("count_if(object_id IS NULL) AS n_without_id"),
    )
    rubric_problems = _count_problems(
        stored_rubrics.join(by_rubric, "id", "full"),
        link_without_rubric="if(is_stored, 0, n_links)",
        link_without_id="n_without_id",
        rubric_without_link="bigint(n_links IS NULL)",
        rubric_without_parent="bigint(is_orphan)",
    )

    stored_articles = data.read("articles").selectExpr(
        "obj_id AS id", "true AS is_stored"
    )
    by_article = article_links(links).groupBy(F.col("object_id").alias("id"))
    article_problems = _count_problems(
        stored_articles.join(
            by_article.agg(F.expr("count(*) AS n_links")), "id", "full"
        ),
        link_without_article="if(is_stored, 0, n_links)",
        article_without_link="bigint(n_links IS NULL)",
    )
    return rubric_problems.union(article_problems)


def rubric_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, pending, loaded and failed articles per rubric."""
    data = Dataset(spark, data_dir)
    articles = data.read("articles").selectExpr(
        "obj_id", "migration_status", "true AS is_stored"
    )
    pairs = get_rubric_article_pairs(data.read("rubrics_objects")).join(
        articles, "obj_id", "left"
    )
    conditions = {
        "n_articles": "true",
        "n_missing": "is_stored IS NULL",
        "n_pending": "is_stored AND migration_status IS NULL",
        "n_success": f"migration_status = '{SUCCESS}'",
        "n_error": f"migration_status != '{SUCCESS}'",
    }
    counts = pairs.groupBy("rubric_id").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    rubrics = data.read("rubrics").selectExpr("id AS rubric_id", "title")
    coverage = rubrics.join(counts, "rubric_id", "left").fillna(0, list(conditions))
    return coverage.withColumn("success_share", F.try_divide("n_success", "n_articles"))


def embedded_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loaded article's rubrics that appear only in its payload or only in listings."""
    data = Dataset(spark, data_dir)
    articles = with_entries(
        filter_loaded(data.read("articles")), "links", ["id", "type"]
    )
    payload_rubrics = articles.where("entries IS NOT NULL").selectExpr(
        "obj_id",
        "array_compact(filter(entries, link -> link.type = 'category').id) AS named",
    )
    joined = payload_rubrics.join(
        collect_rubric_sets(data.read("rubrics_objects")), "obj_id", "left"
    )
    mismatches = joined.selectExpr(
        "obj_id",
        """stack(2, 'payload', nvl(array_except(named, rubric_ids), array_distinct(named)),
                    'listing', array_except(rubric_ids, named)) AS (found_in, ids)""",
    )
    return mismatches.selectExpr("obj_id", "explode(ids) AS rubric_id", "found_in")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile article response fields: JSON types, first and last seen times, and if stored."""
    responses = records.with_field_types(
        Dataset(spark, data_dir).read("article_responses")
    )
    responses = deduplicate_response_metadata(
        responses.select("response_id", "fetched_at", "fields")
    )
    fields = responses.selectExpr("fetched_at", "inline(fields)")
    profile = fields.groupBy("field_name", "json_type").agg(
        F.expr("count(*) AS n_responses"),
        F.expr("min(fetched_at) AS first_seen_at"),
        F.expr("max(fetched_at) AS last_seen_at"),
    )
    stored_fields = ("obj_id", *map(api_field, PAYLOAD_COLUMNS))
    return profile.selectExpr("*", f"field_name IN {stored_fields} AS is_stored")


def article_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each payload column of loaded articles: missing values, distinct counts and sizes."""
    articles = filter_loaded(Dataset(spark, data_dir).read("articles"))
    unpivoted = articles.unpivot([], list(PAYLOAD_COLUMNS), "column_name", "value")
    # Hash long values to reduce shuffle size. A 64-character digest never equals a short value.
    values = unpivoted.selectExpr(
        "column_name",
        "if(octet_length(value) < 64, value, sha2(value, 256)) AS value",
        "length(value) AS n_characters",
        "octet_length(value) AS n_bytes",
    )
    value_counts = values.groupBy(values.columns).agg(F.count("*").alias("n"))
    name_rows = [{"column_name": column} for column in PAYLOAD_COLUMNS]
    zero_counts = create_literal_df(
        spark, name_rows, text_columns("column_name")
    ).selectExpr("*", "0L AS n")
    by_column = value_counts.unionByName(zero_counts, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
        F.expr("sum(if(value = 'null', n, 0)) AS n_json_null"),
        F.expr("sum(if(value = '', n, 0)) AS n_empty"),
        F.expr("count(value) AS n_distinct"),
        F.expr("bigint(max(n_characters)) AS max_length"),
        F.expr("sum(n * nvl(n_bytes, 0)) AS total_bytes"),
    )


def reconcile_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded article's stored values that differ from its latest valid response."""
    data = Dataset(spark, data_dir)
    latest = get_latest_responses(
        records.parse_valid_documents(data.read("article_responses"))
    )
    source = latest.select(
        F.col("request_id").alias("obj_id"),
        "response_id",
        records.payload_values().alias("source"),
    )
    # Force a sort-merge join, since both sides contain full article text. The planner greatly
    # underestimates the size of parsed bodies and would broadcast them through the driver.
    joined = filter_loaded(data.read("articles")).join(source.hint("merge"), "obj_id")
    unpivoted = joined.selectExpr(
        "obj_id",
        f"""inline(arrays_zip(array{PAYLOAD_COLUMNS}, array({", ".join(PAYLOAD_COLUMNS)}), source))
            AS (column_name, stored_value, source_value)""",
        "response_id",
    )
    return unpivoted.where("NOT stored_value <=> source_value")


def audit_sample(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return a deterministic article sample stratified by rubric and load status, with weights."""
    data = Dataset(spark, data_dir)
    population = get_rubric_article_pairs(data.read("rubrics_objects")).join(
        data.read("articles"), "obj_id"
    )
    population = population.selectExpr(
        "struct(rubric_id, migration_status) AS stratum", "obj_id"
    )
    sort_key = F.expr("sha2(concat(stratum.rubric_id, ':', obj_id), 256)")
    sample = top_per_key(population, ["stratum"], [sort_key], size)
    return sample.join(population.groupBy("stratum").count(), "stratum").selectExpr(
        "stratum.rubric_id",
        "obj_id",
        "stratum.migration_status",
        "count AS stratum_size",
        f"count / least(count, {size:d}) AS sample_weight",
    )


def _count_problems(df: DataFrame, **count_exprs: str) -> DataFrame:
    """Return one row per id and named problem whose count expression is positive."""
    counts = df.selectExpr(
        "id", *(f"{expr} AS {problem}" for problem, expr in count_exprs.items())
    )
    problems = counts.unpivot("id", list(count_exprs), "problem", "n_rows").where(
        "n_rows > 0"
    )
    return problems.select("problem", "id", "n_rows")


STATUS_COUNTS_SQL = """
SELECT grouping(migration_status, process_status, elastic_status)::INTEGER AS rolled_up,
       migration_status, process_status, elastic_status, count(*) AS n_articles
FROM articles
GROUP BY CUBE (migration_status, process_status, elastic_status) HAVING count(*) > 0
"""

ORPHAN_AUDIT_SQL = f"""
WITH {ARTICLE_PAIRS_CTE}
SELECT problem, id, count(*) AS n_rows FROM (
    SELECT 'link_without_rubric' AS problem, rubric_id AS id
    FROM rubrics_objects ANTI JOIN rubrics ON rubrics.id = rubric_id
    UNION ALL
    SELECT 'link_without_id', rubric_id FROM rubrics_objects WHERE object_id IS NULL
    UNION ALL
    SELECT 'link_without_article', object_id
    FROM rubrics_objects ANTI JOIN articles ON obj_id = object_id
    WHERE kind = 'article' AND object_id IS NOT NULL
    UNION ALL
    SELECT 'article_without_link', obj_id FROM articles ANTI JOIN pairs ON obj_id = object_id
    UNION ALL
    SELECT 'rubric_without_link', id FROM rubrics ANTI JOIN rubrics_objects ON id = rubric_id
    UNION ALL
    SELECT 'rubric_without_parent', r.id FROM rubrics r ANTI JOIN rubrics p ON p.id = r.parent_id
    WHERE r.parent_id IS NOT NULL
) GROUP BY problem, id
"""

RUBRIC_LOAD_COVERAGE_SQL = f"""
WITH {ARTICLE_PAIRS_CTE}
SELECT r.id AS rubric_id, r.title, count(object_id) AS n_articles,
       count(object_id) - count(obj_id) AS n_missing,
       count(obj_id) - count(migration_status) AS n_pending,
       count(*) FILTER (migration_status = 'success') AS n_success,
       count(*) FILTER (migration_status != 'success') AS n_error,
       n_success / nullif(n_articles, 0) AS success_share
FROM rubrics r LEFT JOIN pairs ON pairs.rubric_id = r.id LEFT JOIN articles ON obj_id = object_id
GROUP BY r.id, r.title
"""

ARTICLE_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
           count(*) FILTER ({column} = 'null') AS n_json_null,
           count(*) FILTER ({column} = '') AS n_empty, count(DISTINCT {column}) AS n_distinct,
           max(length({column})) AS max_length,
           coalesce(sum(strlen({column})), 0)::BIGINT AS total_bytes
    FROM articles WHERE migration_status = 'success'
    """ for column in PAYLOAD_COLUMNS)

AUDIT_SAMPLE_SQL = f"""
WITH {ARTICLE_PAIRS_CTE}
SELECT rubric_id, obj_id, migration_status, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS sample_weight
FROM pairs JOIN articles ON obj_id = object_id
WINDOW stratum AS (PARTITION BY rubric_id, migration_status)
QUALIFY row_number() OVER (stratum ORDER BY sha256(rubric_id || ':' || obj_id)) <= 5
"""
