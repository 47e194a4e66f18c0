"""Split a table into ordered slices of roughly equal size for batch processing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderflow.session import new_temp_path
from orderflow.sources.folder import Folder

BATCH_ROWS_SETTING = "spark.orderflow.batchRows"
MIN_BATCHES_SETTING = "spark.orderflow.fewestBatches"

ROWS_PER_FILE = 1_000_000

# Smaller files let every core read part of a slice. These limits keep the small-file overhead from
# outweighing the gain in parallelism.
MIN_ROWS_PER_FILE = 10_000
MOST_SMALL_FILES = 10_000

_LAYOUT_FILE = "_files_per_slice"


@dataclass(frozen=True)
class BatchConfig:
    """Batch sizing: ``rows`` is the approximate maximum batch size and ``fewest`` the minimum batch count."""

    rows: int = 500_000_000
    fewest: int = 3

    @classmethod
    def of(cls, spark: SparkSession, default_rows: int | None = None) -> BatchConfig:
        """Read the batch configuration from the Spark session settings."""
        defaults = {
            BATCH_ROWS_SETTING: default_rows or cls.rows,
            MIN_BATCHES_SETTING: cls.fewest,
        }
        return cls(
            *(int(spark.conf.get(name, str(value))) for name, value in defaults.items())
        )


class TableSlices:
    """A Parquet copy of a table, range-partitioned by ``order``. Each slice is a group of consecutive files.

    Regardless of input partitioning or slice count, writing the copy takes one shuffle and reading all slices
    takes one scan. Each file is written by one task and usually read by one, so a large slice has a file for every
    core. If ``folder`` already contains the copy, it is reused.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        batch_config: BatchConfig | None = None,
        folder: str | None = None,
    ):
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self._is_temporary = folder is None
        self._folder = Folder(self.spark, folder or new_temp_path(self.spark, "slices"))
        self.path = f"{self._folder.path}/sorted"
        if not self._folder.exists("sorted"):
            self._write(rows, order, batch_config or BatchConfig.of(self.spark))
        self.files_per_slice = int(self._folder.read_text(f"sorted/{_LAYOUT_FILE}"))
        self.files = self._folder.names("sorted/part-*")

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield the slices in order."""
        for start in range(0, len(self.files), self.files_per_slice):
            paths = (
                f"{self.path}/{name}"
                for name in self.files[start : start + self.files_per_slice]
            )
            yield self.spark.read.schema(self.schema).parquet(*paths)

    def discard(self) -> None:
        """Delete the copy, which is as large as the table, if it is in this instance's own temporary folder."""
        if self._is_temporary:
            self._folder.delete("sorted")

    def _write(
        self, rows: DataFrame, order: Sequence[str], batch_config: BatchConfig
    ) -> None:
        row_count = max(rows.count(), 1)
        staging_dir = f"draft-{uuid.uuid4().hex}"
        num_slices = max(math.ceil(row_count / batch_config.rows), batch_config.fewest)
        max_small_files = min(row_count // MIN_ROWS_PER_FILE, MOST_SMALL_FILES)
        slice_parallelism = min(
            self.spark.sparkContext.defaultParallelism, max_small_files // num_slices
        )
        num_partitions = num_slices * max(
            math.ceil(row_count / num_slices / ROWS_PER_FILE), slice_parallelism
        )
        rows.repartitionByRange(num_partitions, *order).write.parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        # Rows with equal sort keys share a partition, so there may be fewer files than requested partitions.
        files_per_slice = max(
            len(self._folder.names(f"{staging_dir}/part-*")) // num_slices, 1
        )
        self._folder.date_by_name(f"{staging_dir}/part-*")
        self._folder.write_text(f"{staging_dir}/{_LAYOUT_FILE}", str(files_per_slice))
        self._folder.rename(staging_dir, "sorted")


def iter_slices(
    rows: DataFrame, order: Sequence[str], batch_config: BatchConfig | None = None
) -> Iterator[DataFrame]:
    """The slices one after the other. They can be read until the loop over them ends."""
    slices = TableSlices(rows, order, batch_config)
    yield from slices
    slices.discard()
