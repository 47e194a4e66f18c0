"""Backfills that replay a stored table through streaming jobs in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderflow.operators.slicing import TableSlices
from orderflow.session import run_concurrently
from orderflow.streaming.job import StreamJob


class Replay(TableSlices):
    """Replays a table as a file stream, with one slice per micro-batch.

    If ``folder`` is given, the sliced copy is persisted there so that stopped jobs can resume from their checkpoints.
    """

    def stream(self, slices: int | None = None) -> DataFrame:
        """Return a stream of all slices, or of only the first ``slices`` if given."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.files_per_slice
        )
        if slices:
            reader = reader.option(
                "pathGlobFilter",
                f"{{{','.join(self.files[: slices * self.files_per_slice])}}}",
            )
        return reader.parquet(self.path)

    def through(self, *jobs: StreamJob) -> None:
        """Run each job as a single query over the slices it has not yet processed."""
        queries = [job.start(self.stream()) for job in jobs]
        run_concurrently(self.spark, [query.awaitTermination for query in queries])
        self.discard()

    def alongside(self, job: StreamJob, interval: str) -> None:
        """Run a job as if live, with one slice per trigger ``interval``, and stop it once it has caught up."""
        query = job.start(self.stream(), interval)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        self.discard()
