"""Query plans for API and load monitoring: throughput, latency, failures and outages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.functions.times import local_time_text, time_bucket, time_bucket_start
from backissue.operators import outcomes
from backissue.operators.articles import pending
from backissue.operators.joins import lookup_join
from backissue.operators.links import parse_listings
from backissue.operators.ordered import OrderedGroups, exact_medians, longest_gaps
from backissue.operators.periods import consecutive_runs
from backissue.operators.records import with_validity_flags
from backissue.operators.responses import has_no_body, deduplicate_response_metadata
from backissue.session import spool
from backissue.sources.api import BATCH_SIZE, ENDPOINTS
from backissue.sources.dataset import Dataset

NEWSROOM_ZONE = "Europe/Moscow"

_SECONDS_PER_HOUR = 3600
_MS_PER_HOUR = 3_600_000


def link_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute object counts, failures and throughput per rubric and cycle, with cycle totals."""
    responses = Dataset(spark, data_dir).read("listing_responses")
    sizes = parse_listings(responses, fields=["kind"]).selectExpr(
        "response_id",
        "cycle_id",
        "request_id",
        "elapsed_ms",
        "array_size(elements) AS n_objects",
    )
    by_rubric = deduplicate_response_metadata(sizes).groupBy(
        "cycle_id", F.col("request_id").alias("rubric_id")
    )
    metrics = {
        "n_rubrics": "1",
        "n_responses": "count(*)",
        "n_failed": "count_if(n_objects IS NULL)",
        "n_objects": "nvl(sum(n_objects), 0)",
        "elapsed_ms": "sum(elapsed_ms)",
    }
    rubric_stats = by_rubric.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )
    group_cols = ["cycle_id", "rubric_id"]
    grouped = rubric_stats.groupingSets([group_cols, ["cycle_id"]], *group_cols)
    return grouped.agg(
        *(F.expr(f"sum({name}) AS {name}") for name in metrics)
    ).selectExpr(
        "cycle_id",
        "rubric_id IS NULL AS is_total",
        "rubric_id",
        *metrics,
        "if(elapsed_ms > 0, n_objects * 1000D / elapsed_ms, null) AS objects_per_second",
    )


def load_progress(
    spark: SparkSession, data_dir: str, zone: str = NEWSROOM_ZONE
) -> DataFrame:
    """Return each run's cumulative attempts, mean hourly rate and local time after each batch."""
    batches = _read_batch_log(spark, data_dir).drop("select_ms", "fetch_ms", "save_ms")
    progress = OrderedGroups.of(batches, ["run_id"], ["batch_id"]).scan(
        running={"n_done": "n_rows", "total_ms": "nvl(elapsed_ms, 0)"}
    )
    localized = progress.rows.withColumn(
        "finished_local", local_time_text("finished_at", zone)
    )
    return localized.selectExpr(
        "batch_id",
        "run_id",
        "backlog",
        "n_done",
        "total_ms",
        f"if(total_ms > 0, n_done * {_MS_PER_HOUR}D / total_ms, null) AS articles_per_hour",
        "finished_local",
    )


def format_local_time(
    spark: SparkSession, data_dir: str, zone: str = NEWSROOM_ZONE
) -> DataFrame:
    """Format each batch's finish time in the given time zone (the newsroom's by default)."""
    finished_local = local_time_text("finished_at", zone).alias("finished_local")
    return _read_batch_log(spark, data_dir).select("batch_id", finished_local)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run: backlog completion, median batch time, longest gap, fetch time share."""
    batches = _read_batch_log(spark, data_dir)
    timings = batches.selectExpr("*", "select_ms + fetch_ms + save_ms AS steps_ms")
    totals = timings.groupBy("run_id").agg(
        F.expr("count(*) AS n_batches"),
        F.expr("sum(n_rows) AS n_done"),
        F.expr("max(backlog) AS backlog"),
        F.expr("sum(fetch_ms) FILTER (WHERE steps_ms IS NOT NULL) AS fetch_ms"),
        F.expr("sum(steps_ms) AS steps_ms"),
    )
    medians = exact_medians(batches, ["run_id"], "elapsed_ms")
    gaps = longest_gaps(
        Dataset(spark, data_dir).read("batch_log"), ["run_id"], "finished_at"
    )
    return (
        totals.join(medians, "run_id", "left")
        .join(gaps, "run_id", "left")
        .selectExpr(
            "run_id",
            "n_batches",
            "n_done",
            "backlog",
            "n_done >= backlog AS drained",
            "median AS median_ms",
            "if(n_batches > 1, gap_seconds, null) AS longest_gap_seconds",
            "if(steps_ms > 0, fetch_ms / steps_ms, null) AS fetch_share",
        )
    )


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of batch time on size per year, and estimate the backlog in hours."""
    batches = _read_batch_log(spark, data_dir).where("elapsed_ms > 0 AND n_rows > 0")
    stats_by_size = batches.groupBy(
        F.expr("year(finished_at) AS log_year"), "n_rows"
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(elapsed_ms) AS ms"),
        F.expr("var_pop(elapsed_ms) AS var"),
    )
    # With one row per batch size, the residuals can be summed directly. Deriving them from sums of
    # squares would lose all precision when the fit is good.
    over_year = "OVER (PARTITION BY log_year)"
    centred = stats_by_size.selectExpr(
        "*",
        f"n_rows - sum(n * double(n_rows)) {over_year} / sum(n) {over_year} AS dx",
        f"ms - sum(n * ms) {over_year} / sum(n) {over_year} AS dy",
        f"sum(n) {over_year} >= 3 AND count(*) {over_year} >= 2 AS has_line",
    )
    with_slope = centred.selectExpr(
        "*",
        f"if(has_line, sum(n * dx * dy) {over_year} / sum(n * dx * dx) {over_year}, null) AS slope",
    )
    models = with_slope.groupBy("log_year").agg(
        F.expr("sum(n) AS n_batches"),
        F.expr("sum(n * (ms - slope * n_rows)) / sum(n) AS base_ms"),
        F.expr("max(slope) AS ms_per_article"),
        F.expr("sqrt(sum(n * (var + pow(dy - slope * dx, 2))) / sum(n)) AS rmse_ms"),
    )
    n_pending = (
        pending(Dataset(spark, data_dir).read("articles"))
        .selectExpr("count(*)")
        .scalar()
    )
    n_batches = F.ceil(n_pending / BATCH_SIZE)
    backlog_ms = n_batches * F.col("base_ms") + n_pending * F.col("ms_per_article")
    return models.withColumn("backlog_hours", backlog_ms / _MS_PER_HOUR)


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles per endpoint, with at most 0.01% rank error."""
    data = Dataset(spark, data_dir)
    timings = (
        data.read(endpoint.table)
        .where("elapsed_ms IS NOT NULL")
        .dropDuplicates([endpoint.response_key])
        .selectExpr(f"'{endpoint.name}' AS endpoint", "fetched_at", "elapsed_ms")
        for endpoint in ENDPOINTS
    )
    fetch_date = F.expr("date(fetched_at) AS fetch_date")
    by_day = reduce(DataFrame.union, timings).groupBy("endpoint", fetch_date)
    quantiles = "percentile_approx(elapsed_ms, array(0.5, 0.95, 0.99), 10000)"
    return by_day.agg(
        F.expr("count(*) AS n_responses"),
        *(
            F.expr(f"{quantiles}[{i}] AS p{percent}_ms")
            for i, percent in enumerate((50, 95, 99))
        ),
        F.expr("max(elapsed_ms) AS max_ms"),
    )


def response_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing and article responses by day, HTTP status and body validation outcome."""
    data = Dataset(spark, data_dir)
    classified = {
        "listing": outcomes.classify_listing_responses(data.read("listing_responses")),
        "article": outcomes.classify_article_responses(data.read("article_responses")),
    }
    listings, articles = (
        deduplicate_response_metadata(responses).selectExpr(
            f"'{endpoint}' AS endpoint",
            "date(fetched_at) AS fetch_date",
            "http_status",
            "outcome",
            "request_id",
        )
        for endpoint, responses in classified.items()
    )
    grouped = listings.union(articles).groupBy(
        "endpoint", "fetch_date", "http_status", "outcome"
    )
    return grouped.agg(
        F.expr("count(*) AS n_responses"), F.expr("count(DISTINCT request_id) AS n_ids")
    )


def stuck_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles requested more than once with no valid response, and the time spent."""
    data = Dataset(spark, data_dir)
    responses = deduplicate_response_metadata(
        with_validity_flags(data.read("article_responses"))
    )
    request_stats = responses.groupBy("request_id").agg(
        F.expr("count(*) AS n_responses"),
        F.expr("count_if(is_object) AS n_wrong_id"),
        F.expr("min(fetched_at) AS first_fetched_at"),
        F.expr("max(fetched_at) AS last_fetched_at"),
        F.expr("nvl(sum(elapsed_ms), 0) AS wasted_ms"),
        F.expr("max_by(http_status, (fetched_at, response_id)) AS last_http_status"),
        F.expr("any(is_good) AS was_answered"),
    )
    stuck = request_stats.where("n_responses > 1 AND NOT was_answered").drop(
        "was_answered"
    )
    pending_articles = pending(data.read("articles"))
    pending_flags = pending_articles.selectExpr(
        "obj_id AS request_id", "true AS is_pending"
    )
    return stuck.join(pending_flags, "request_id", "left").fillna({"is_pending": False})


def outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hourly buckets where over half of article responses had no body."""
    responses = Dataset(spark, data_dir).read("article_responses")
    hour = time_bucket("fetched_at", _SECONDS_PER_HOUR).alias("step")
    failed_id = F.when(has_no_body(), F.col("request_id")).alias("failed_id")
    attempts, _ = spool(
        deduplicate_response_metadata(responses.select("response_id", hour, failed_id))
    )

    hours = attempts.groupBy("step").agg(
        F.expr("2 * count(failed_id) > count(*) AS is_down")
    )
    outages = consecutive_runs(hours.where("is_down"), [])
    outage_hours = outages.selectExpr(
        "*", "explode(sequence(first_step, last_step)) AS step"
    )
    outage_attempts = lookup_join(
        attempts, outage_hours, "step", spread_by="response_id"
    )
    return outage_attempts.groupBy(
        time_bucket_start(F.col("first_step"), _SECONDS_PER_HOUR).alias("started_at"),
        time_bucket_start(F.col("last_step") + 1, _SECONDS_PER_HOUR).alias("ended_at"),
    ).agg(
        F.expr("count(*) AS n_responses"),
        F.expr("count(failed_id) AS n_failed"),
        F.expr("count(DISTINCT failed_id) AS n_failed_ids"),
    )


def _read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("batch_log").dropDuplicates(["batch_id"])


_BATCHES_CTE = "batches AS (SELECT DISTINCT * FROM batch_log)"
_LOCAL_TIME_EXPR = f"""strftime(
    timezone('{NEWSROOM_ZONE}', timezone('UTC', finished_at)), '%Y-%m-%d %H:%M:%S')"""

FORMAT_LOCAL_TIME_SQL = f"""
WITH {_BATCHES_CTE} SELECT batch_id, {_LOCAL_TIME_EXPR} AS finished_local FROM batches
"""

LOAD_PROGRESS_SQL = f"""
WITH {_BATCHES_CTE}
SELECT batch_id, run_id, backlog, (sum(n_rows) OVER run)::BIGINT AS n_done,
       (sum(coalesce(elapsed_ms, 0)) OVER run)::BIGINT AS total_ms,
       CASE WHEN total_ms > 0 THEN n_done * 3600000 / total_ms END AS articles_per_hour,
       {_LOCAL_TIME_EXPR} AS finished_local
FROM batches WINDOW run AS (PARTITION BY run_id ORDER BY batch_id)
"""

RUN_SUMMARY_SQL = f"""
WITH {_BATCHES_CTE},
timed AS (
    SELECT *, select_ms + fetch_ms + save_ms AS steps_ms,
           epoch_us(finished_at) - lag(epoch_us(finished_at))
               OVER (PARTITION BY run_id ORDER BY finished_at) AS gap_us
    FROM batches
)
SELECT run_id, count(*) AS n_batches, sum(n_rows)::BIGINT AS n_done, max(backlog) AS backlog,
       sum(n_rows) >= max(backlog) AS drained, median(elapsed_ms::DOUBLE) AS median_ms,
       max(gap_us) / 1e6 AS longest_gap_seconds,
       CASE WHEN sum(steps_ms) > 0
            THEN sum(fetch_ms) FILTER (steps_ms IS NOT NULL) / sum(steps_ms) END AS fetch_share
FROM timed GROUP BY run_id
"""

BATCH_TIME_MODEL_SQL = f"""
WITH {_BATCHES_CTE},
points AS (
    SELECT year(finished_at)::INTEGER AS log_year, n_rows AS x, elapsed_ms AS y
    FROM batches WHERE elapsed_ms > 0 AND n_rows > 0
),
lines AS (
    SELECT log_year, regr_intercept(y, x) AS base_ms, regr_slope(y, x) AS ms_per_article
    FROM points GROUP BY log_year HAVING count(*) >= 3 AND count(DISTINCT x) >= 2
),
backlog AS (SELECT count(*) AS p FROM articles WHERE migration_status IS NULL)
SELECT log_year, count(*) AS n_batches, base_ms, ms_per_article,
       sqrt(avg(pow(y - base_ms - ms_per_article * x, 2))) AS rmse_ms,
       (ceil((FROM backlog) / 50) * base_ms + (FROM backlog) * ms_per_article) / 3600000
           AS backlog_hours
FROM points LEFT JOIN lines USING (log_year) GROUP BY log_year, base_ms, ms_per_article
"""

OUTAGE_PERIODS_SQL = """
WITH attempts AS (
    SELECT DISTINCT response_id, request_id, date_trunc('hour', fetched_at) AS hour,
           coalesce(body, '') = '' AS failed
    FROM article_responses
),
down AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS outage
    FROM attempts GROUP BY hour HAVING 2 * count(*) FILTER (failed) > count(*)
)
SELECT min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS n_responses,
       count(*) FILTER (failed) AS n_failed,
       count(DISTINCT request_id) FILTER (failed) AS n_failed_ids
FROM attempts JOIN down USING (hour) GROUP BY outage
"""
