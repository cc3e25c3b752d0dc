"""Classify response bodies, regardless of HTTP status.

The ``outcome`` is the first match among empty, not_json, wrong_shape, wrong_id and ok.
"""

from pyspark.sql import DataFrame

from backissue.functions.strict_json import parse
from backissue.operators.links import parse_listings
from backissue.operators.records import with_validity_flags


def classify_listing_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``outcome``. A listing must be an array containing only objects."""
    listings = parse_listings(responses.selectExpr("*", "body AS raw"), fields=["kind"])
    return _with_outcome(listings, "elements IS NOT NULL", "true").drop("elements")


def classify_article_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``outcome``. An article must be an object with the requested id."""
    flagged_responses = with_validity_flags(responses.selectExpr("*", "body AS raw"))
    return _with_outcome(flagged_responses, "is_object", "is_good").drop(
        "is_object", "is_good"
    )


def _with_outcome(
    responses: DataFrame, has_valid_shape: str, has_expected_id: str
) -> DataFrame:
    # Only the few bodies that fail the shape check are parsed a second time.
    outcome = f"""CASE WHEN {has_valid_shape} THEN if({has_expected_id}, 'ok', 'wrong_id')
                       WHEN nvl(raw, '') = '' THEN 'empty'
                       WHEN {parse("raw", "variant")} IS NULL THEN 'not_json'
                       ELSE 'wrong_shape' END AS outcome"""
    return responses.selectExpr("*", outcome).drop("raw")
