"""General helpers for building expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, ddl_type: str) -> Column:
    """Convert a nested Python value to a single literal of ``ddl_type``, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl_type)


def map_lookup(
    mapping: Mapping, key: str, value_type: str, default: object = None
) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``default``. Intended for config such as topics and schemas."""
    map_literal = typed_literal(mapping, f"map<string, {value_type}>")
    return F.coalesce(
        F.try_element_at(map_literal, F.expr(f"CAST({key} AS string)")), F.lit(default)
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so it is evaluated once per row, regardless of downstream filters.

    Otherwise, predicate pushdown inlines the expression into every filter pushed past the projection.
    """
    return F.explode(F.array(expr))
