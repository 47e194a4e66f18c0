"""Health reports for the message log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import map_lookup
from orderflow.model import EVENTS_TOPIC, RECORD_TOPICS
from orderflow.operators.codec import decode
from orderflow.operators.ordered import previous_non_null, with_ordered_measures
from orderflow.sources.registry import SchemaRegistry

PARTITION_KEYS = ["topic", "partition_id"]


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Return each partition's volume, offset range and key skew, without shuffling message values."""
    key_stats = messages.groupBy(*PARTITION_KEYS, "msg_key").agg(
        F.expr("count(*) AS messages"),
        F.expr("sum(coalesce(length(msg_value), 0)) AS value_bytes"),
        F.expr("min(msg_offset) AS first_offset"),
        F.expr("max(msg_offset) AS last_offset"),
    )
    partition_stats = key_stats.groupBy(*PARTITION_KEYS).agg(
        F.expr("sum(messages) AS messages"),
        F.expr("sum(value_bytes) AS value_bytes"),
        F.expr("min(first_offset) AS first_offset"),
        F.expr("max(last_offset) AS last_offset"),
        F.expr("sum(IF(msg_key IS NULL, messages, 0)) AS null_keys"),
        F.expr("count(msg_key) AS distinct_keys"),
        F.expr(
            "min(IF(msg_key IS NULL, NULL, struct(-messages AS negated, msg_key))) AS top"
        ),
    )
    return partition_stats.selectExpr(
        "* EXCEPT (top)",
        "top.msg_key AS top_key",
        "coalesce(-top.negated, 0) AS top_key_messages",
        "messages / sum(messages) OVER (PARTITION BY topic) AS topic_share",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the offset ranges missing between consecutive messages in each partition."""
    offsets = messages.selectExpr(*PARTITION_KEYS, "msg_offset", "msg_ts")
    return (
        with_ordered_measures(
            offsets,
            PARTITION_KEYS,
            ["msg_offset"],
            prior=previous_non_null("struct(msg_offset, msg_ts)"),
        )
        .filter("msg_offset > prior.msg_offset + 1")
        .selectExpr(
            *PARTITION_KEYS,
            "prior.msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - prior.msg_offset - 1 AS missing_offsets",
            "prior.msg_ts AS before_ts",
            "msg_ts AS after_ts",
        )
    )


def build_decode_report(
    messages: DataFrame, registry: SchemaRegistry, topics: Sequence[str] = RECORD_TOPICS
) -> DataFrame:
    """Report the schema versions in use and the undecodable message counts per topic and day.

    ``handling`` shows how the jobs treat undecodable messages: consumers of the event topic skip them, and
    the loader sends them to the dead-letter topic.
    """
    subjects = {
        schema_id: {"subject": subject, "version_no": version}
        for schema_id, (subject, version) in registry.subjects.items()
    }
    return (
        decode(
            messages.selectExpr("topic", "date(msg_ts) AS msg_day", "msg_value"),
            registry,
            topics,
            columns=(),
        )
        .groupBy("topic", "msg_day", "schema_id", "fault")
        .agg(F.expr("count(*) AS messages"))
        .withColumn(
            "writer",
            map_lookup(
                subjects, "schema_id", "struct<subject: string, version_no: int>"
            ),
        )
        .selectExpr(
            "topic",
            "msg_day",
            "coalesce(schema_id, -1) AS schema_id",
            "coalesce(fault, 'ok') AS verdict",
            "writer.*",
            f"""CASE WHEN fault IS NULL THEN 'process'
                     WHEN topic = '{EVENTS_TOPIC}' THEN 'skip'
                     ELSE 'dead_letter' END AS handling""",
            "messages",
            "messages / sum(messages) OVER (PARTITION BY topic, msg_day) AS day_share",
        )
    )
