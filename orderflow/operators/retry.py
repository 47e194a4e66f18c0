"""Apply a user-supplied handler to every row, with per-key ordering and bounded retries."""

from __future__ import annotations

import sys
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Called with a record as a dict and the 1-based attempt number. Signals failure by raising.
Handler = Callable[[dict[str, Any], int], object]

DEFAULT_ATTEMPTS = 3
DEFAULT_PAUSE_SECONDS = 1.0

# Default handler batch size. One task may receive the whole batch, and repeats all its calls if it is rerun.
HANDLER_BATCH_ROWS = 5_000_000

# Backpressure limit: a task stops reading while more rows than this await a retry or are queued behind one.
MAX_PENDING_ROWS = 100_000


def apply_with_retries(
    df: DataFrame,
    handler: Handler,
    record: str,
    keys: Sequence[str],
    order_cols: Sequence[str],
    attempts: int = DEFAULT_ATTEMPTS,
    pause_seconds: float = DEFAULT_PAUSE_SECONDS,
) -> DataFrame:
    """Call ``handler`` on the executors for each non-null value of the struct column ``record``.

    Replaces that column with ``calls``, each attempt's sequence number within its task, and ``error``, the
    last error message if all attempts failed. A row is not attempted until the previous row with the same ``keys``
    has succeeded or exhausted its retries. Other keys are not blocked, so their retry delays overlap. Rows with a
    null record skip the handler and the shuffle. This reads ``df`` twice, so cache it if it is expensive.

    Per-key ordering requires processing each key in one task, so this is meant for batches of bounded size. Spark
    reruns lost tasks, so handlers must be idempotent.
    """
    if attempts < 1:
        raise ValueError("at least one attempt is needed")
    schema = (
        df.drop(record)
        .selectExpr("*", "array(0L) AS calls", "'' AS error")
        .schema.toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def call_handler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues = _RetryQueues(handler, record, attempts, pause_seconds)
        for batch in batches:
            for row in batch.to_pylist():
                queues.add(tuple(row[name] for name in keys), row)
                queues.retry(MAX_PENDING_ROWS)
            yield pa.RecordBatch.from_pylist(queues.take_settled(), arrow_schema)
        queues.retry(0)
        yield pa.RecordBatch.from_pylist(queues.take_settled(), arrow_schema)

    partitioned_df = (
        df.where(df[record].isNotNull())
        .repartition(*keys)
        .sortWithinPartitions(*order_cols)
    )
    empty_result_exprs = (
        "CAST(array() AS array<bigint>) AS calls",
        "string(NULL) AS error",
    )
    skipped_df = (
        df.where(df[record].isNull()).drop(record).selectExpr("*", *empty_result_exprs)
    )
    return partitioned_df.mapInArrow(call_handler, schema).union(skipped_df)


class _RetryQueues:
    """Holds a FIFO queue of rows for each key whose first row is awaiting a retry."""

    def __init__(
        self, handler: Handler, record: str, attempts: int, pause_seconds: float
    ):
        self._handler = handler
        self._record = record
        self._attempts = attempts
        self._pause = pause_seconds
        self._lanes: dict[tuple, deque[dict]] = {}
        self._pausing: deque[tuple[float, tuple]] = deque()
        self._settled = []
        self._waiting = 0
        self._call_numbers = count()

    def add(self, key: tuple, row: dict) -> None:
        """Enqueue a row, and attempt it immediately if no earlier row with the same key is pending."""
        queue = self._lanes.setdefault(key, deque())
        queue.append(row | {"calls": [], "error": None})
        self._waiting += 1
        if len(queue) == 1:
            self._work_off(key)

    def retry(self, max_pending: int) -> None:
        """Run the retries that are due, then block on later ones until at most ``max_pending`` rows are pending."""
        while self._pausing and (
            self._waiting > max_pending or self._pausing[0][0] <= time.monotonic()
        ):
            retry_at, key = self._pausing.popleft()
            if (wait_seconds := retry_at - time.monotonic()) > 0:
                time.sleep(wait_seconds)
            self._work_off(key)

    def take_settled(self) -> list[dict]:
        """Return the rows that have succeeded or exhausted their retries since the last call."""
        completed_rows, self._settled = self._settled, []
        return completed_rows

    def _work_off(self, key: tuple) -> None:
        queue = self._lanes[key]
        while queue:
            if not self._attempt(queue[0]):
                self._pausing.append((time.monotonic() + self._pause, key))
                return
            self._settled.append(queue.popleft())
            self._waiting -= 1
        del self._lanes[key]

    def _attempt(self, row: dict) -> bool:
        """Call the handler once, and return whether the row has succeeded or exhausted its retries."""
        if row[self._record] is not None:
            row["calls"].append(next(self._call_numbers))
            try:
                self._handler(row[self._record], len(row["calls"]))
                row["error"] = None
            except Exception as error:
                row["error"] = str(error)
        return row["error"] is None or len(row["calls"]) == self._attempts
