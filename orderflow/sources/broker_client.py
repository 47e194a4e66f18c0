"""Publish through a user-supplied client when Spark has no connector for the broker."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderflow.operators.retry import (
    DEFAULT_ATTEMPTS,
    DEFAULT_PAUSE_SECONDS,
    Handler,
    apply_with_retries,
)
from orderflow.session import materialize
from orderflow.sources.message_log import SOURCE_ARRIVAL_ORDER
from orderflow.sources.table import BatchId

_MESSAGE_COLUMNS = ("topic", "msg_key", "msg_value", "msg_ts", "headers")


@dataclass(frozen=True)
class BrokerClient:
    """A sink that calls ``send(message, attempt)`` on the executors, preserving per-key message order.

    ``send`` receives a dict of ``topic``, ``msg_key``, ``msg_value``, ``msg_ts`` and optional ``headers``. It must
    return once the broker acknowledges the message, and raise on failure. Delivery is at least once.
    """

    send: Handler
    attempts: int = DEFAULT_ATTEMPTS
    pause_seconds: float = DEFAULT_PAUSE_SECONDS

    def publish(
        self,
        messages: DataFrame,
        batch: BatchId | None = None,
        counts: Mapping[str, int] | None = None,
        order: Sequence[str] = SOURCE_ARRIVAL_ORDER,
    ) -> DataFrame:
        """Send messages and return those that failed every attempt, with ``error`` in place of ``msg_value``."""
        message_expr = f"struct({', '.join(name for name in _MESSAGE_COLUMNS if name in messages.columns)}) AS message"
        wrapped = messages.selectExpr("*", message_expr).drop("msg_value", "headers")
        keys = ["topic", "msg_key"]
        results = apply_with_retries(
            wrapped,
            self.send,
            "message",
            keys,
            order,
            self.attempts,
            self.pause_seconds,
        )
        return materialize(
            results.filter("error IS NOT NULL").drop("calls"), "refused-messages"
        )
