"""Convert article responses to records that match the article table schema.

Parsing a body is cheaper than serializing its fields back to text. Callers therefore parse with
:func:`with_document`, filter the responses, and convert the rest with :func:`with_payload_columns`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backissue.functions.strict_json import (
    as_text,
    compact_json,
    parse,
    parse_object,
    to_stored_text,
    type_name,
    with_parsed_column,
)
from backissue.schemas import ERROR, PAYLOAD_COLUMNS, SUCCESS, api_field


def with_document(
    responses: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Replace ``body`` with ``document`` and ``is_good``.

    ``document`` holds ``obj_id`` and the API fields for ``columns``. It is null unless the body is
    a strict JSON object. ``is_good`` is true if the document's ``obj_id`` matches ``request_id``.
    """
    fields = ["obj_id", *map(api_field, columns)]
    parsed = with_parsed_column(
        responses, "document", parse_object("body", fields)
    ).drop("body")
    return parsed.selectExpr(
        "*", f"{as_text('document.obj_id')} <=> request_id AS is_good"
    )


def with_validity_flags(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the flags ``is_good`` and ``is_object``."""
    documents = with_document(responses, columns=())
    return documents.selectExpr("*", "document IS NOT NULL AS is_object").drop(
        "document"
    )


def parse_valid_documents(
    responses: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Return the valid responses, each with its parsed ``document``."""
    return with_document(responses, columns).where("is_good").drop("is_good")


def payload_values(columns: Sequence[str] = PAYLOAD_COLUMNS) -> Column:
    """Return an array of the ``document`` values for ``columns``, serialized for storage."""
    field_refs = ", ".join(f"document.`{api_field(column)}`" for column in columns)
    return F.expr(f"transform(array({field_refs}), value -> {to_stored_text('value')})")


def with_payload_columns(
    documents: DataFrame, columns: Sequence[str] = PAYLOAD_COLUMNS
) -> DataFrame:
    """Replace ``document`` with the payload ``columns``, which are all null for a null document."""
    serialized = documents.withColumn("_values", payload_values(columns))
    column_exprs = (f"_values[{i}] AS {column}" for i, column in enumerate(columns))
    return serialized.selectExpr("*", *column_exprs).drop("document", "_values")


def key_by_request_id(documents: DataFrame) -> DataFrame:
    """Add ``obj_id`` and ``migration_status`` for the requested article.

    A document with a mismatched id is set to null. Otherwise it could overwrite another row and
    leave the requested one pending indefinitely.
    """
    return documents.withColumns(
        {
            "obj_id": F.col("request_id"),
            "migration_status": _migration_status("is_good"),
            "document": F.expr("if(is_good, document, null)"),
        }
    )


def key_by_payload_id(documents: DataFrame) -> DataFrame:
    """Add ``obj_id`` and ``migration_status``, using the unvalidated id of any JSON object."""
    key_sql = f"if(document IS NULL, request_id, {to_stored_text('document.obj_id')})"
    return documents.withColumns(
        {
            "obj_id": F.expr(key_sql),
            "migration_status": _migration_status("document IS NOT NULL"),
        }
    )


def explode_field_values(responses: DataFrame) -> DataFrame:
    """Return one row per top-level body field, with ``field_name`` and its serialized ``value``."""
    fields = _with_parsed_fields(responses).selectExpr(
        "*", "explode(fields) AS (field_name, field)"
    )
    return fields.selectExpr("*", f"{to_stored_text('field')} AS value").drop(
        "fields", "field"
    )


def with_field_types(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with ``fields``: each top-level ``field_name`` and its ``json_type``."""
    field_struct = f"named_struct('field_name', field.key, 'json_type', {type_name('field.value')})"
    field_types = F.expr(f"transform(map_entries(fields), field -> {field_struct})")
    return _with_parsed_fields(responses).withColumn("fields", field_types)


def with_canonical_body(responses: DataFrame) -> DataFrame:
    """Canonicalize ``body`` so that equal documents have equal text; null if not strict JSON."""
    parsed = with_parsed_column(responses, "document", parse("body", "variant"))
    return parsed.withColumn("body", F.expr(compact_json("document"))).drop("document")


def _with_parsed_fields(responses: DataFrame) -> DataFrame:
    return with_parsed_column(
        responses, "fields", parse("body", "map<string, variant>")
    ).drop("body")


def _migration_status(success_condition: str) -> Column:
    return F.expr(f"if({success_condition}, '{SUCCESS}', '{ERROR}')")
