"""Explicit schemas for the stored tables and raw logs. The library never infers a schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

# Article fields persisted from the content API, in table column order.
PAYLOAD_COLUMNS = (
    "announce",
    "authors",
    "date_modified",
    "full_text",
    "images",
    "index_priority",
    "is_active",
    "is_announce",
    "is_paid",
    "link_title",
    "links",
    "obj_kind",
    "projects",
    "release_date",
    "spiegel",
    "title",
    "uannounce",
    "url",
)

# Article columns owned by other applications. Every merge preserves their values.
RESERVED_COLUMNS = (
    "process_status",
    "elastic_status",
    "lemmatized_text",
    "entities_text",
    "entities_grouped",
)

# Element field types for the payload columns that hold JSON arrays of objects.
ENTRY_FIELDS = {
    "authors": {
        "id": "bigint",
        "link_kind_name": "string",
        "name": "string",
        "uri": "string",
    },
    "images": {
        "height": "int",
        "paid": "int",
        "source": "string",
        "src": "string",
        "type": "string",
        "width": "int",
    },
    "links": {
        "id": "bigint",
        "section_type": "string",
        "title": "string",
        "type": "string",
        "uri": "string",
    },
    "projects": {"id": "bigint", "title": "string", "uri": "string", "url": "string"},
}

# Values of migration_status. A null status means that the article is still pending.
SUCCESS = "success"
ERROR = "error"


def api_field(column: str) -> str:
    """Return the API field name for an article column."""
    return "full-text" if column == "full_text" else column


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_columns(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return columns(**dict.fromkeys(names, TEXT))


def joined(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


RUBRICS = text_columns("id", "parent_id", "title", "uri")
LINKS = text_columns("rubric_id", "object_id", "datetime", "kind")
ARTICLES = text_columns(
    "obj_id", *PAYLOAD_COLUMNS, "migration_status", *RESERVED_COLUMNS
)

_RESPONSE_FIELDS = columns(
    fetched_at=TIMESTAMP, http_status=INT, elapsed_ms=LONG, body=TEXT
)
TAXONOMY_RESPONSES = joined(columns(cycle_id=LONG), _RESPONSE_FIELDS)
LISTING_RESPONSES = joined(
    columns(response_id=LONG, cycle_id=LONG, request_id=TEXT), _RESPONSE_FIELDS
)
ARTICLE_RESPONSES = joined(columns(response_id=LONG, request_id=TEXT), _RESPONSE_FIELDS)

# Landing schema for API responses: a superset of the three log schemas above.
LANDED_RESPONSES = joined(
    text_columns("request_id", "url"),
    _RESPONSE_FIELDS,
    columns(response_id=LONG, cycle_id=LONG, batch_id=LONG),
)

BATCH_LOG = columns(
    batch_id=LONG,
    run_id=LONG,
    finished_at=TIMESTAMP,
    backlog=LONG,
    n_rows=LONG,
    elapsed_ms=LONG,
    select_ms=LONG,
    fetch_ms=LONG,
    save_ms=LONG,
)
CYCLE_LOG = columns(
    cycle_id=LONG,
    stage=TEXT,
    outcome=TEXT,
    n_rows=LONG,
    n_success=LONG,
    n_error=LONG,
    reason=TEXT,
    elapsed_ms=LONG,
)

BY_TABLE = {
    "rubrics": RUBRICS,
    "rubrics_objects": LINKS,
    "articles": ARTICLES,
    "taxonomy_responses": TAXONOMY_RESPONSES,
    "listing_responses": LISTING_RESPONSES,
    "article_responses": ARTICLE_RESPONSES,
    "batch_log": BATCH_LOG,
    "feature_articles": columns(article_id=LONG, title=TEXT, full_text=TEXT),
    "feature_links": columns(rubric_id=TEXT, article_id=LONG),
}

# Primary keys of the stored tables. Links have none because listings contain duplicates.
PRIMARY_KEYS = {"rubrics": ("id",), "rubrics_objects": (), "articles": ("obj_id",)}
