"""Editorial reports on published articles by author, story, project and rubric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.functions.text import parse_boolean
from backissue.functions.times import parse_datetime, parse_release_date
from backissue.jobs.exports import store_reach_sketches
from backissue.operators.articles import filter_loaded, filter_released, with_entries
from backissue.operators.keyed import top_per_key
from backissue.operators.links import (
    article_links,
    get_rubric_article_pairs,
    collect_rubric_sets,
)
from backissue.operators.ordered import OrderedGroups
from backissue.operators.overlap import count_member_pairs
from backissue.plans.dialect import (
    ARTICLE_PAIRS_CTE,
    valid_datetime_sql,
    valid_release_date_sql,
)
from backissue.session import checkpoint, new_scratch_dir, spool
from backissue.sources.dataset import Dataset


def author_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's latest name, article and co-author counts, and release date range."""
    articles = filter_loaded(Dataset(spark, data_dir).read("articles"))
    bylines = checkpoint(
        with_entries(articles, "authors", ["id", "name"]).select(
            "obj_id",
            "entries",
            parse_release_date("release_date").alias("released_at"),
            F.expr(
                "sort_array(array_distinct(array_compact(entries.id))) AS author_ids"
            ),
        )
    )
    article_authors = bylines.selectExpr(
        "*", "explode(author_ids) AS author_id"
    ).selectExpr(
        "*",
        "get(array_compact(filter(entries, entry -> entry.id = author_id).name), 0) AS name",
    )
    latest_name = F.expr(
        "max_by(name, (released_at, obj_id)) FILTER (WHERE name IS NOT NULL)"
    )
    authors = article_authors.groupBy("author_id").agg(
        latest_name.alias("author_name"),
        F.expr("count(*) AS n_articles"),
        F.expr("min(released_at) AS first_released_at"),
        F.expr("max(released_at) AS last_released_at"),
    )
    coauthor_pairs = count_member_pairs(bylines.select("author_ids"))
    coauthor_counts = (
        coauthor_pairs.selectExpr("explode(array(a, b)) AS author_id")
        .groupBy("author_id")
        .count()
    )
    return authors.join(coauthor_counts, "author_id", "left").selectExpr(
        "author_id",
        "author_name",
        "n_articles",
        "nvl(count, 0) AS n_coauthors",
        "first_released_at",
        "last_released_at",
    )


def story_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each story's articles by release time, adding the previous id and gap in minutes."""
    articles = filter_released(Dataset(spark, data_dir).read("articles"))
    story_ids = (
        "array_distinct(array_compact(filter(entries, link -> link.type = 'story').id))"
    )
    story_articles = with_entries(articles, "links", ["id", "type"]).selectExpr(
        f"explode({story_ids}) AS story_id", "obj_id", "released_at"
    )
    stories = OrderedGroups.of(
        checkpoint(story_articles), ["story_id"], ["released_at", "obj_id"]
    )
    timelines = stories.scan(
        running={"seq_no": "1"},
        total={"n_articles": "1"},
        previous={"previous_id": "obj_id", "previous_at": "released_at"},
    )
    gap_minutes = F.expr("(released_at - previous_at) DIV INTERVAL 1 MINUTE")
    return timelines.rows.withColumn("gap_minutes", gap_minutes).drop("previous_at")


def latest_per_rubric(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most recently released active articles in each rubric."""
    dataset = Dataset(spark, data_dir)
    active_articles = filter_released(dataset.read("articles")).where(
        parse_boolean("is_active")
    )
    rubric_articles = get_rubric_article_pairs(dataset.read("rubrics_objects")).join(
        active_articles, "obj_id"
    )
    latest_articles = top_per_key(
        rubric_articles, ["rubric_id"], [F.desc("released_at"), "obj_id"], n
    )
    return latest_articles.select(
        "rubric_id", "seq_no", "obj_id", "released_at", "title"
    )


def project_output_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published and paid articles per project and month. Subtotals count each article once."""
    articles = with_entries(
        filter_released(Dataset(spark, data_dir).read("articles")), "projects", ["id"]
    )
    article_projects = articles.withColumn("paid", parse_boolean("is_paid")).selectExpr(
        "left(string(released_at), 7) AS release_month",
        "paid",
        "posexplode_outer(array_distinct(array_compact(entries.id))) AS (position, project_id)",
    )
    # Cross-project totals count only an article's first project, which avoids a distinct count.
    is_first = F.expr("nvl(position, 0) = 0 AS is_first")
    partial_counts = article_projects.groupBy(
        "project_id", "release_month", "paid", is_first
    ).count()

    def build_count_sql(condition: str) -> str:
        return f"""if(grouping(project_id) = 0, sum(if({condition}, count, 0)),
                      sum(if({condition} AND is_first, count, 0)))"""

    cube = partial_counts.cube("project_id", "release_month").agg(
        F.expr(
            "array('project_month', 'project', 'month', 'total')[grouping_id()] AS grain"
        ),
        F.expr(build_count_sql("true")).alias("n_articles"),
        F.expr(build_count_sql("paid")).alias("n_paid"),
    )
    return cube.select("grain", "project_id", "release_month", "n_articles", "n_paid")


def rubric_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rubric's weekly count of newly listed articles with its prior four-week mean."""
    links = article_links(Dataset(spark, data_dir).read("rubrics_objects"))
    dated_links = links.withColumn("day", parse_datetime("datetime").cast("date"))
    first_listings = dated_links.groupBy("rubric_id", "object_id").agg(
        F.min("day").alias("day")
    )
    week_start = F.expr("date_sub(day, weekday(day)) AS week_start")
    weekly_counts = (
        first_listings.where("day IS NOT NULL").groupBy("rubric_id", week_start).count()
    )
    baseline_window = """OVER (PARTITION BY rubric_id ORDER BY unix_date(week_start)
                            RANGE BETWEEN 28 PRECEDING AND 7 PRECEDING)"""
    trends = weekly_counts.selectExpr(
        "rubric_id",
        "week_start",
        "count AS n_articles",
        f"nvl(sum(count) {baseline_window}, 0) / 4 AS baseline",
    )
    return trends.withColumn("growth", F.try_divide("n_articles", "baseline"))


def rubric_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of rubrics that share articles, with their Jaccard similarity and lift."""
    links = Dataset(spark, data_dir).read("rubrics_objects")
    rubric_sets, n_articles = spool(collect_rubric_sets(links).select("rubric_ids"))
    rubric_sizes = (
        rubric_sets.selectExpr("explode(rubric_ids) AS rubric_id")
        .groupBy("rubric_id")
        .count()
    )
    pairs = (
        count_member_pairs(rubric_sets)
        .join(rubric_sizes.toDF("a", "n_a"), "a")
        .join(rubric_sizes.toDF("b", "n_b"), "b")
    )
    return pairs.selectExpr(
        "a AS rubric_a",
        "b AS rubric_b",
        "n_a",
        "n_b",
        "n_both",
        "n_both / (n_a + n_b - n_both) AS jaccard",
        f"n_both * {n_articles}D / (double(n_a) * n_b) AS lift",
    )


def approx_rubric_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles ever listed, per rubric and overall."""
    responses = Dataset(spark, data_dir).read("listing_responses")
    sketches = store_reach_sketches(
        responses, new_scratch_dir(spark, "reach-sketches")
    ).read()
    merged = sketches.rollup("rubric_id").agg(
        F.expr("count(DISTINCT cycle_id) AS n_cycles"),
        F.expr("hll_union_agg(sketch) AS sketch"),
    )
    # The estimate of an unmerged HLL sketch depends on insertion order. Union it with itself so
    # that the estimate depends only on the set of ids.
    return merged.selectExpr(
        "rubric_id IS NULL AS is_total",
        "rubric_id",
        "n_cycles",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS approx_articles",
    )


LATEST_PER_RUBRIC_SQL = f"""
WITH {ARTICLE_PAIRS_CTE},
active AS (
    SELECT obj_id, title, {valid_release_date_sql("release_date")} AS released_at FROM articles
    WHERE migration_status = 'success' AND is_active IN ('1', 'true')
)
SELECT rubric_id,
       row_number() OVER (PARTITION BY rubric_id ORDER BY released_at DESC, obj_id)::INT AS seq_no,
       obj_id, released_at, title
FROM pairs JOIN active ON obj_id = object_id WHERE released_at IS NOT NULL QUALIFY seq_no <= 10
"""

RUBRIC_WEEKLY_TRENDS_SQL = f"""
WITH firsts AS (
    SELECT rubric_id, date_trunc('week', min({valid_datetime_sql("datetime")}))::DATE AS week_start
    FROM rubrics_objects WHERE kind = 'article' AND object_id IS NOT NULL
    GROUP BY rubric_id, object_id
),
weeks AS (SELECT *, count(*) AS n FROM firsts WHERE week_start IS NOT NULL GROUP BY ALL)
SELECT w.rubric_id, w.week_start, w.n AS n_articles, coalesce(sum(b.n), 0) / 4 AS baseline,
       w.n / nullif(baseline, 0) AS growth
FROM weeks w LEFT JOIN weeks b
  ON b.rubric_id = w.rubric_id AND w.week_start - b.week_start BETWEEN 7 AND 28
GROUP BY w.rubric_id, w.week_start, w.n
"""

RUBRIC_COOCCURRENCE_SQL = f"""
WITH {ARTICLE_PAIRS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY rubric_id) AS n FROM pairs)
SELECT a.rubric_id AS rubric_a, b.rubric_id AS rubric_b, a.n AS n_a, b.n AS n_b, count(*) AS n_both,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT object_id) FROM pairs) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.object_id = b.object_id AND a.rubric_id < b.rubric_id
GROUP BY a.rubric_id, b.rubric_id, a.n, b.n
"""
