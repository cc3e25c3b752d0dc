"""DuckDB expressions shared by the ``_SQL`` statements of several modules."""

ARTICLE_PAIRS_CTE = """
pairs AS (
    SELECT DISTINCT rubric_id, object_id FROM rubrics_objects
    WHERE kind = 'article' AND object_id IS NOT NULL
)"""


def valid_datetime_sql(column: str) -> str:
    return _valid_timestamp_sql(column, "%Y-%m-%d %H:%M:%S")


def valid_release_date_sql(column: str) -> str:
    return _valid_timestamp_sql(column, "%Y%m%d%H%M")


def _valid_timestamp_sql(column: str, fmt: str) -> str:
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} AND year({parsed}) > 0 THEN {parsed} END"
