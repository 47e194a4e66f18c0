"""Schema validation for typed rows and JSON documents, using only built-in Spark expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import evaluate_once
from orderflow.sources.registry import RecordSchema, field_to_column

# The schema_of_variant prefixes accepted for each schema type.
_COMPATIBLE_JSON_TYPES = {
    "record": ["OBJECT"],
    "string": ["STRING"],
    "int": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
}


def _flatten_field_types(schema: RecordSchema) -> dict[str, str]:
    """Map each field path to its type, listing nested records before their fields."""
    field_types: dict[str, str] = {}
    for field, field_type in schema.fields.items():
        parts = field.split(".")
        field_types |= {
            ".".join(parts[:depth]): "record" for depth in range(1, len(parts))
        }
        field_types[field] = field_type
    return field_types


def missing_fields(schema: RecordSchema) -> Column:
    """Return a comma-separated list of the required fields that are null in a typed row, or '' if none are.

    Nested records are struct columns. A null struct is reported without its child fields.
    """

    def column_path(field: str) -> str:
        return ".".join(map(field_to_column, field.split(".")))

    null_checks = []
    for field in _flatten_field_types(schema):
        parent = field.rpartition(".")[0]
        parent_present = f"{column_path(parent)} IS NOT NULL" if parent else "true"
        null_checks.append(
            f"IF({parent_present} AND {column_path(field)} IS NULL, '{field}', NULL)"
        )
    return F.expr(f"concat_ws(',', {', '.join(null_checks)})")


def validate_documents(
    documents: DataFrame, json_col: str, schema: RecordSchema
) -> DataFrame:
    """Validate the JSON in ``json_col``, adding ``violations`` and the record's flattened columns.

    ``violations`` is ``malformed`` unless the text is exactly one strict JSON object. Otherwise it
    lists ``missing:<field>`` and ``type:<field>`` in schema order, and is '' for a valid record.
    Types are not coerced. The record's columns are only meaningful in valid rows.
    """
    # Keep the last value for duplicate JSON keys. Spark offers this only as a session setting, read at run time.
    documents.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    # Spark's parser stops after the first value. To detect trailing content, wrap the text in an array ending
    # with a random sentinel: the text is a single value if and only if the sentinel is the second element.
    sentinel = uuid.uuid4().hex
    parse_sql = f"""try_parse_json(concat('[', {json_col}, ',"{sentinel}"]'))"""
    field_types = {"": "record", **_flatten_field_types(schema)}
    type_cols = {field: f"_type{index}" for index, field in enumerate(field_types)}

    def json_type_sql(field: str) -> str:
        type_sql = f"substring_index(schema_of_variant(variant_get(_json, '{_json_path(field)}')), '<', 1)"
        child = next(
            (name for name in field_types if name and name.rpartition(".")[0] == field),
            None,
        )
        # Inferring a whole object's schema is slow, and unnecessary once a child field has been found.
        return (
            f"IF(variant_get(_json, '{_json_path(child)}') IS NULL, {type_sql}, 'OBJECT')"
            if child
            else type_sql
        )

    def value_sql(field: str) -> str:
        return f"try_variant_get(_json, '{_json_path(field)}', '{field_types[field]}')"

    def type_check_sql(field: str) -> str:
        check = f"left({type_cols[field]}, 7) IN ({', '.join(map(repr, _COMPATIBLE_JSON_TYPES[field_types[field]]))})"
        return (
            f"({check} AND {value_sql(field)} IS NOT NULL)"
            if field_types[field] == "int"
            else check
        )

    parsed = documents.withColumn("_json", evaluate_once(F.expr(parse_sql))).selectExpr(
        "*",
        f"try_variant_get(_json, '$[1]', 'string') = '{sentinel}' AS _whole",
        *(f"{json_type_sql(field)} AS {name}" for field, name in type_cols.items()),
    )
    violation_exprs = [
        f"""CASE WHEN ({type_check_sql(field.rpartition(".")[0])}) IS NOT TRUE THEN NULL
                 WHEN coalesce({type_cols[field]}, 'VOID') = 'VOID' THEN 'missing:{field}'
                 WHEN NOT {type_check_sql(field)} THEN 'type:{field}' END"""
        for field in _flatten_field_types(schema)
    ]
    return parsed.selectExpr(
        *documents.columns,
        f"IF(_whole AND {type_check_sql('')}, concat_ws(',', {', '.join(violation_exprs)}), 'malformed') AS violations",
        *(f"{value_sql(field)} AS {field_to_column(field)}" for field in schema.fields),
    )


def _json_path(field: str) -> str:
    return f"$[0].{field}" if field else "$[0]"
