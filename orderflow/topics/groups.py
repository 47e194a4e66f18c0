"""Consumer groups: committed offsets, subscriptions and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.merges import latest_per_key
from orderflow.operators.skew import can_broadcast, lookup_join
from orderflow.session import materialize

GROUP_PARTITION_KEYS = ["group_id", "topic", "partition_id"]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each group's ``next_offset`` per partition from its latest commit, even if that rewinds the offset."""
    latest_commits = latest_per_key(
        commits, GROUP_PARTITION_KEYS, ["committed_at", "commit_id"]
    )
    return latest_commits.selectExpr(*GROUP_PARTITION_KEYS, "next_offset")


class Subscriptions:
    """Consumer group offsets. A group subscribes to all partitions of every topic in which it has an offset."""

    def __init__(self, offsets: DataFrame):
        self.positions = offsets
        self._small = can_broadcast(offsets)

    def offered(self, messages: DataFrame) -> DataFrame:
        """Return one row per message and subscribed group, flagged ``unread`` if the group has not consumed it."""
        subscribers = self.positions.selectExpr("group_id", "topic").distinct()
        group_messages = lookup_join(
            messages, subscribers, ["topic"], "inner", self._small
        )
        with_offsets = lookup_join(
            group_messages, self.positions, GROUP_PARTITION_KEYS, "left", self._small
        )
        return with_offsets.withColumn(
            "unread", F.expr("coalesce(msg_offset >= next_offset, true)")
        ).drop("next_offset")


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the pending message count and oldest pending timestamp per group and partition.

    Offsets have gaps, so lag is computed by counting messages instead of subtracting from the end offset.
    """
    offsets = materialize(get_committed_offsets(commits))
    backlog = (
        Subscriptions(offsets)
        .offered(messages.selectExpr("topic", "partition_id", "msg_offset", "msg_ts"))
        .groupBy(*GROUP_PARTITION_KEYS)
        .agg(
            F.expr("max(msg_offset) + 1 AS end_offset"),
            F.expr("count_if(unread) AS pending"),
            F.expr("min(IF(unread, msg_ts, NULL)) AS oldest_pending"),
        )
    )
    return offsets.join(backlog, GROUP_PARTITION_KEYS, "full").selectExpr(
        *GROUP_PARTITION_KEYS,
        "next_offset AS committed_offset",
        "end_offset",
        "coalesce(pending, 0) AS pending",
        "oldest_pending",
    )
