"""Fact table maintenance: retention, row merging and small-file compaction."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.times import (
    duration_to_micros,
    datetime_to_year_month,
    to_year_month,
)
from orderflow.session import cached
from orderflow.sources.folder import Folder
from orderflow.sources.table import Table, parse_folder_version
from orderflow.warehouse.tables import FactTable


class MaintenanceReport(NamedTuple):
    """The monthly partitions that a maintenance run dropped or rewrote."""

    dropped: list[int]
    rewritten: list[int]


def plan_retention(df: DataFrame, fact_table: FactTable, as_of: datetime) -> DataFrame:
    """Return the retention action at ``as_of`` for each monthly partition: ``drop``, ``keep`` or ``rewrite``."""
    live_predicate = fact_table.is_live(as_of)
    return (
        df.groupBy(to_year_month("event_ts").alias("event_month"))
        .agg(
            F.expr(f"count_if(NOT {live_predicate}) AS expired_rows"),
            F.expr(f"count_if({live_predicate}) AS kept_rows"),
            F.expr(
                f"min(IF({live_predicate}, event_ts, NULL)) + INTERVAL {fact_table.retention_days} DAYS AS next_expiry"
            ),
        )
        .selectExpr(
            f"'{fact_table.name}' AS table_name",
            "event_month",
            "expired_rows",
            "kept_rows",
            "CASE WHEN kept_rows = 0 THEN 'drop' WHEN expired_rows = 0 THEN 'keep' ELSE 'rewrite' END AS verdict",
            "next_expiry",
        )
    )


def maintain_table(
    table: Table, fact_table: FactTable, as_of: datetime
) -> MaintenanceReport:
    """Apply the retention and merge rules of ``fact_table`` to ``table``, rewriting only partitions that change.

    Months that ended before the retention cutoff are dropped without a scan. Of the rest, only those appended to
    since the last maintenance run are read, plus the cutoff month if the cutoff has moved. Each step is a single
    commit, so an interrupted run loses no data and is safe to retry.
    """
    snapshot = table.current()
    cutoff = fact_table.expiry_limit(as_of)
    cutoff_month = datetime_to_year_month(cutoff)
    cutoff_micros = duration_to_micros(cutoff - datetime.min)
    merged_version_key, written_version_key = (
        f"{prefix} by {', '.join(fact_table.merge_keys)}"
        for prefix in ("merged", "last written")
    )

    def needs_scan(month: int) -> bool:
        versions = set(map(parse_folder_version, table.live_folders([month]))) - {
            snapshot.marks.get(written_version_key)
        }
        has_new_data = max(versions, default=0) > snapshot.marks.get(
            merged_version_key, 0
        )
        if month == cutoff_month:
            return has_new_data or cutoff_micros != snapshot.marks.get(
                "expired through"
            )
        return has_new_data and bool(fact_table.merge_keys)

    months = [int(month) for month in table.partitions()]
    report = MaintenanceReport([month for month in months if month < cutoff_month], [])
    table.drop(report.dropped)
    if candidate_months := [
        month for month in months if month >= cutoff_month and needs_scan(month)
    ]:
        folders_by_month = {
            month: table.live_folders([month]) for month in candidate_months
        }
        stored_df = table.read_folders(
            [name for folders in folders_by_month.values() for name in folders]
        )
        with cached(
            fact_table.merged(stored_df.filter(fact_table.is_live(as_of)))
        ) as merged_df:
            remaining_counts = _count_rows_in_changed_months(stored_df, merged_df)
            empty_months = [
                month for month in remaining_counts if not remaining_counts[month]
            ]
            report = MaintenanceReport(
                sorted(report.dropped + empty_months),
                sorted(set(remaining_counts).difference(empty_months)),
            )
            changed_df = merged_df.filter(F.col("event_month").isin(report.rewritten))
            staged = (
                table.stage(changed_df, clustered=True) if report.rewritten else None
            )
        marks = {merged_version_key: snapshot.version, "expired through": cutoff_micros}
        replaced_folders = [
            name for month in remaining_counts for name in folders_by_month[month]
        ]
        version = table.current().version
        table.commit(
            staged,
            replaced_folders,
            marks={**marks, written_version_key: version + 1},
            after_version=version,
        )
    table.release()
    return report


def _count_rows_in_changed_months(
    stored_df: DataFrame, merged_df: DataFrame
) -> dict[int, int]:
    """Return the remaining row count for each changed month.

    Retention and merging only remove rows, so a month has changed exactly when its row count has dropped.
    """
    row_counts = (
        stored_df.selectExpr("event_month", "1 AS before", "0 AS after")
        .union(merged_df.selectExpr("event_month", "0", "1"))
        .groupBy("event_month")
        .agg(F.sum("before"), F.sum("after"))
    )
    return {
        month: after for month, before, after in row_counts.collect() if after < before
    }


def compact(table: Table, min_growth_ratio: float = 0.25) -> list[str]:
    """Compact partitions that have grown by at least ``min_growth_ratio`` and return their partition values.

    Each is rewritten into a few sorted files. The threshold bounds write amplification: a rewrite costs at most a
    fixed multiple of the data appended since the last one, regardless of table size.
    """
    table_dir = Folder(table.spark, table.path)
    partitions_to_compact = []
    for partition in table.partitions():
        base_size, *appended_sizes = map(
            table_dir.size, table.live_folders([partition])
        )
        if appended_sizes and sum(appended_sizes) >= min_growth_ratio * base_size:
            partitions_to_compact.append(partition)
    table.rewrite(lambda df: df, partitions_to_compact)
    table.release()
    return partitions_to_compact
