"""Shared DataFrame helpers for the corpus operators: document keys, materialization and bounded sampling."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import new_temp_path, session_settings
from orderflow.sources.folder import Folder

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once it is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def document_key() -> Column:
    """Return a key that identifies and orders documents, even when ids are null or duplicated.

    Keys sort by ascending id, nulls last. Rows with the same id and text are treated as one document.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def to_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Nest each row as ``doc`` (its key) and ``row`` (all its columns) to avoid collisions with working columns."""
    # A materialized key has nullable fields. Match that type so that joins on it can reuse a shuffle by key.
    key = document_key().cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    )
    return docs_df.select(key.alias("doc"), F.struct("*").alias("row"))


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Return :func:`to_keyed_rows` with one row per document. Rows are partially deduplicated before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("doc"))
    return (
        to_keyed_rows(docs_df)
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so a retried task produces the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def take_bounded_sample(rows: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly and deterministically by ``key_cols``; keep all rows if they fit."""
    fraction = 2 * max_rows / max(rows.count(), 1)
    random_value = deterministic_uniform(F.lit("sample"), *key_cols)
    return rows.filter(random_value < fraction).orderBy(random_value).limit(max_rows)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate result to shared storage, where it survives executor loss, and read it back."""
    return _write_and_reload(rows, new_temp_path(rows.sparkSession, purpose))


@contextmanager
def store_temporarily(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize a large, short-lived result like :func:`store`, and delete its folder on exit."""
    parent, _, name = new_temp_path(rows.sparkSession, purpose).rpartition("/")
    try:
        yield _write_and_reload(rows, f"{parent}/{name}")
    finally:
        Folder(rows.sparkSession, parent).delete(name)
