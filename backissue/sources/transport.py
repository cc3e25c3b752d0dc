"""Transports that fetch responses over HTTP or replay them from response logs."""

from dataclasses import dataclass
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from backissue.operators.joins import lookup_join
from backissue.operators.responses import (
    deduplicate_responses,
    filter_by_cycle,
    join_earliest_response,
)
from backissue.sources import download
from backissue.sources.api import LISTING, TAXONOMY, Endpoint
from backissue.sources.dataset import Dataset

# Serialize the download module with task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(download)


class Transport(Protocol):
    """Request interface. Task threads call ``get`` once per prepared request, without retries."""

    get: download.Getter
    is_live: bool

    def prepare(
        self, requests_df: DataFrame, endpoint: Endpoint, cycle_id: int
    ) -> DataFrame:
        """Return the requests, optionally with an ``options`` struct of kwargs for ``get``."""


@dataclass(frozen=True)
class HttpTransport:
    get: download.Getter = download.http_get
    is_live = True

    def prepare(
        self, requests_df: DataFrame, endpoint: Endpoint, cycle_id: int
    ) -> DataFrame:
        return requests_df


@dataclass(frozen=True)
class ReplayTransport:
    """Replays logged responses to simulate a load without calling the API.

    Article requests get their earliest response, and taxonomy requests get the cycle's response.
    Listings are paginated, so listing requests get every page logged in the cycle.
    """

    logs: Dataset
    get = staticmethod(download.replay)
    is_live = False

    def prepare(
        self, requests_df: DataFrame, endpoint: Endpoint, cycle_id: int
    ) -> DataFrame:
        log_df = self.logs.read(endpoint.table)
        if endpoint == TAXONOMY:
            log_df = log_df.selectExpr(
                "*", "string(cycle_id) AS request_id", "cycle_id AS response_id"
            )
        if endpoint == LISTING:
            pages_df = filter_by_cycle(log_df, cycle_id)
            deduplicated_df = deduplicate_responses(pages_df)
            matched_df = lookup_join(
                deduplicated_df, requests_df, "request_id", spread_by="response_id"
            )
            responses_df = matched_df.unionByName(
                requests_df.join(pages_df, "request_id", "left_anti"), True
            )
        else:
            responses_df = join_earliest_response(requests_df, log_df)
        options_expr = "struct(http_status, elapsed_ms, body) AS options"
        return responses_df.selectExpr(*requests_df.columns, options_expr)
