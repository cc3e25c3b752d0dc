"""Query plans for scheduling API requests and landing the raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backissue.functions.strict_json import parse, with_parsed_column
from backissue.operators.articles import backlog, pending
from backissue.operators.ordered import with_row_number
from backissue.session import new_scratch_dir
from backissue.sources.api import (
    ARTICLE,
    BATCH_SIZE,
    LISTING,
    TAXONOMY,
    ContentApi,
    Endpoint,
)
from backissue.sources.dataset import Dataset
from backissue.sources.documents import read_documents, write_documents
from backissue.sources.feeds import LiveFeed
from backissue.sources.transport import ReplayTransport, Transport

EXAMPLE_API = ContentApi()


def next_pending_batch(
    spark: SparkSession, data_dir: str, size: int = BATCH_SIZE
) -> DataFrame:
    """Return the first ``size`` pending article ids in lexicographic order, numbered from 1."""
    ids = pending(Dataset(spark, data_dir).read("articles")).select("obj_id")
    batch = (
        ids.orderBy("obj_id")
        .limit(size)
        .agg(F.expr("sort_array(collect_list(obj_id)) AS ids"))
    )
    exploded = batch.selectExpr("posexplode(ids) AS (position, obj_id)")
    return exploded.selectExpr("obj_id", "position + 1 AS seq_no")


def build_request_urls(
    spark: SparkSession, data_dir: str, api: ContentApi = EXAMPLE_API
) -> DataFrame:
    """Build the request URL for each stored rubric's listing and each stored article."""
    data = Dataset(spark, data_dir)
    listings = api.requests(LISTING, data.read("rubrics").select("id"))
    articles = api.requests(ARTICLE, data.read("articles").select("obj_id"))
    return _with_endpoint_name(LISTING, listings).union(
        _with_endpoint_name(ARTICLE, articles)
    )


def plan_request_batches(
    spark: SparkSession,
    data_dir: str,
    api: ContentApi = EXAMPLE_API,
    size: int = BATCH_SIZE,
) -> DataFrame:
    """Return the next cycle's requests, with the article backlog split into numbered batches."""
    data = Dataset(spark, data_dir)
    listings = api.requests(LISTING, data.read("rubrics").select("id"))
    queue = with_row_number(
        backlog(data.read("rubrics_objects"), data.read("articles")), ["obj_id"]
    )
    articles = queue.select(
        F.col("obj_id").alias("request_id"),
        api.url(ARTICLE, "obj_id").alias("url"),
        F.expr(f"(seq_no - 1) DIV {size:d} + 1 AS batch_no"),
    )
    return _with_endpoint_name(ARTICLE, articles).unionByName(
        _with_endpoint_name(LISTING, listings), True
    )


def fetch_pending_articles(
    spark: SparkSession,
    data_dir: str,
    api: ContentApi = EXAMPLE_API,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch and land one response per pending article, with an empty body on failure or timeout.

    If ``transport`` is omitted, responses are replayed from the logs in ``data_dir``.
    """
    data = Dataset(spark, data_dir)
    pending_ids = pending(data.read("articles")).select("obj_id")
    responses = _create_feed(data, api, transport).fetch(
        ARTICLE, pending_ids, cycle_id=1
    )
    return responses.select("request_id", "url", "body")


def fetch_by_key(
    spark: SparkSession,
    data_dir: str,
    api: ContentApi = EXAMPLE_API,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch and land each stored rubric's listing pages, with an empty body on failure or timeout.

    If ``transport`` is omitted, the first cycle is replayed from the response logs in ``data_dir``.
    """
    data = Dataset(spark, data_dir)
    rubric_ids = data.read("rubrics").select("id")
    responses = _create_feed(data, api, transport).listings(
        _get_first_cycle_id(data, transport), rubric_ids
    )
    return responses.select("request_id", "url", "body")


def fetch_concurrent(
    spark: SparkSession,
    data_dir: str,
    api: ContentApi = EXAMPLE_API,
    transport: Transport | None = None,
) -> DataFrame:
    """Fetch and land one response per pending or newly linked article, using multiple threads.

    If ``transport`` is omitted, responses are replayed from the logs in ``data_dir``.
    """
    data = Dataset(spark, data_dir)
    ids = backlog(data.read("rubrics_objects"), data.read("articles"))
    return (
        _create_feed(data, api, transport)
        .fetch(ARTICLE, ids, 1)
        .select("request_id", "body")
    )


def land_live_responses(
    spark: SparkSession,
    data_dir: str,
    api: ContentApi = EXAMPLE_API,
    transport: Transport | None = None,
) -> DataFrame:
    """Land one polling cycle's responses for the taxonomy, rubric listings and pending articles.

    If ``transport`` is omitted, the first cycle is replayed from the response logs in ``data_dir``.
    """
    data = Dataset(spark, data_dir)
    feed = _create_feed(data, api, transport)
    cycle_id = _get_first_cycle_id(data, transport)
    taxonomy = feed.taxonomy(cycle_id)
    listings = feed.listings(cycle_id, data.read("rubrics").select("id"))
    pending_ids = pending(data.read("articles")).select("obj_id")
    articles = feed.articles(cycle_id, pending_ids, merged_cycle_id=cycle_id - 1)
    responses = _with_endpoint_name(TAXONOMY, taxonomy).union(
        _with_endpoint_name(LISTING, listings)
    )
    responses = responses.union(_with_endpoint_name(ARTICLE, articles))
    return responses.select("endpoint", "request_id", "url", "http_status", "body")


def read_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each taxonomy document to a file and read back its size, SHA-256 and key count.

    ``n_names`` counts top-level keys and is null if the file is not a strict JSON object.
    """
    responses = Dataset(spark, data_dir).read("taxonomy_responses").where("body != ''")
    scratch_dir = new_scratch_dir(spark, "documents")
    write_documents(
        responses.selectExpr("concat(cycle_id, '.json') AS name", "body"), scratch_dir
    )

    files = read_documents(spark, scratch_dir)
    parsed = with_parsed_column(
        files, "names", parse("cast(content AS string)", "map<string, boolean>")
    )
    return parsed.selectExpr(
        "cast(substring_index(name, '.', 1) AS bigint) AS cycle_id",
        "cast(length(content) AS bigint) AS n_bytes",
        "sha2(content, 256) AS sha256",
        "array_size(map_keys(names)) AS n_names",
    )


def _create_feed(
    data: Dataset, api: ContentApi, transport: Transport | None
) -> LiveFeed:
    landing_dir = new_scratch_dir(data.spark, "landing")
    return LiveFeed(data.spark, landing_dir, api, transport or ReplayTransport(data))


def _get_first_cycle_id(data: Dataset, transport: Transport | None) -> int:
    """Return 1 for a new poll, or the first cycle with recorded listings for a replay."""
    if transport:
        return 1
    return data.read(LISTING.table).selectExpr("nvl(min(cycle_id), 1)").first()[0]


def _with_endpoint_name(endpoint: Endpoint, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"'{endpoint.name}' AS endpoint", "*")


NEXT_PENDING_BATCH_SQL = """
SELECT obj_id, row_number() OVER (ORDER BY obj_id)::INTEGER AS seq_no
FROM articles WHERE migration_status IS NULL ORDER BY obj_id LIMIT 50
"""

BUILD_REQUEST_URLS_SQL = f"""
SELECT 'listing' AS endpoint, id AS request_id,
       '{EXAMPLE_API.base_url}/rubricator/' || id || '.json' AS url
FROM rubrics
UNION ALL
SELECT 'article', obj_id, '{EXAMPLE_API.base_url}/object/article-' || obj_id || '.json'
FROM articles
"""

PLAN_REQUEST_BATCHES_SQL = f"""
WITH backlog AS (
    SELECT obj_id FROM articles WHERE migration_status IS NULL
    UNION
    (SELECT object_id FROM rubrics_objects WHERE kind = 'article' AND object_id IS NOT NULL
     EXCEPT SELECT obj_id FROM articles)
)
SELECT 'listing' AS endpoint, id AS request_id,
       '{EXAMPLE_API.base_url}/rubricator/' || id || '.json' AS url, NULL::BIGINT AS batch_no
FROM rubrics
UNION ALL
SELECT 'article', obj_id, '{EXAMPLE_API.base_url}/object/article-' || obj_id || '.json',
       (row_number() OVER (ORDER BY obj_id) - 1) // 50 + 1
FROM backlog
"""

FETCH_PENDING_ARTICLES_SQL = f"""
SELECT obj_id AS request_id, '{EXAMPLE_API.base_url}/object/article-' || obj_id || '.json' AS url,
       CASE WHEN elapsed_ms > 30000 THEN '' ELSE coalesce(body, '') END AS body
FROM articles LEFT JOIN (
    SELECT * FROM article_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
) answers ON answers.request_id = obj_id
WHERE migration_status IS NULL
"""

FETCH_CONCURRENT_SQL = f"""
SELECT request_id, CASE WHEN elapsed_ms > 30000 THEN '' ELSE coalesce(body, '') END AS body
FROM ({PLAN_REQUEST_BATCHES_SQL}) requests LEFT JOIN (
    SELECT * FROM article_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, response_id) = 1
) answers USING (request_id)
WHERE endpoint = 'article'
"""

FETCH_BY_KEY_SQL = f"""
SELECT id AS request_id, '{EXAMPLE_API.base_url}/rubricator/' || id || '.json' AS url,
       CASE WHEN elapsed_ms > 5000 THEN '' ELSE coalesce(body, '') END AS body
FROM rubrics LEFT JOIN (
    SELECT DISTINCT * FROM listing_responses
    WHERE cycle_id = (SELECT min(cycle_id) FROM listing_responses)
) pages ON pages.request_id = id
"""
