"""Endpoint definitions and client configuration for the content API."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder: a proxy prefix followed by the API URL.
EXAMPLE_BASE_URL = "https://gate.example/proxy?query=https://api.example"

BATCH_SIZE = 50


@dataclass(frozen=True)
class Endpoint:
    """A content API endpoint.

    ``path`` is appended to the base URL, with ``%s`` replaced by the requested id.
    ``response_key`` is the column that identifies a response in the endpoint's log.
    """

    name: str
    path: str
    response_key: str = "response_id"

    @property
    def table(self) -> str:
        return f"{self.name}_responses"


TAXONOMY = Endpoint("taxonomy", "/rubricator.json", response_key="cycle_id")
LISTING = Endpoint("listing", "/rubricator/%s.json")
ARTICLE = Endpoint("article", "/object/article-%s.json")
ENDPOINTS = (TAXONOMY, LISTING, ARTICLE)


@dataclass(frozen=True)
class ContentApi:
    """Base URL, timeouts and rate limits for the API. ``concurrency`` is a cluster-wide limit."""

    base_url: str = EXAMPLE_BASE_URL
    article_timeout_ms: int = 30_000
    listing_timeout_ms: int = 5_000
    concurrency: int = BATCH_SIZE
    batch_pause_ms: int = 50
    batch_size: int = BATCH_SIZE

    def __post_init__(self):
        if min(self.concurrency, self.batch_size) < 1:
            raise ValueError(
                "At least one request must be allowed at a time, and in a batch."
            )
        scheme, host, *_ = urlsplit(self.base_url)
        if not (scheme in ("http", "https") and host or scheme == "file"):
            raise ValueError(
                f"{self.base_url!r} is not an http, https or file address."
            )

    def timeout_ms(self, endpoint: Endpoint) -> int:
        """Return the endpoint's timeout. Taxonomy requests use the listing timeout."""
        return (
            self.article_timeout_ms if endpoint == ARTICLE else self.listing_timeout_ms
        )

    def url(self, endpoint: Endpoint, id_column: str) -> Column:
        """Build the request URL column. Ids are not URL-encoded."""
        return F.concat(F.lit(self.base_url), F.format_string(endpoint.path, id_column))

    def requests(self, endpoint: Endpoint, ids: DataFrame) -> DataFrame:
        """Return ``request_id`` and ``url`` for each id in a single-column DataFrame."""
        return ids.toDF("request_id").withColumn(
            "url", self.url(endpoint, "request_id")
        )
