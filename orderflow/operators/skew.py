"""Hot key detection and salted joins for skewed data.

Hot keys are detected from a sample whose size does not grow with the data. The sample only affects
how rows are partitioned, never the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task's n-th row is a sample candidate if its random draw is below this number divided by n. The lowest
# draws are sampled, so this filters out unlikely candidates early without needing a row count.
EAGER_SAMPLE_SIZE = 512

# A key is hot if it fills at least a quarter of an average shuffle partition: 4 of its 16 sampled rows.
SAMPLES_PER_PARTITION = 16
SAMPLES_OF_HOT_KEY = 4

# Capped because the hot key samples are sent with every task. This is enough to keep thousands of cores busy.
MAX_SAMPLES = 2**15 - 1

BROADCAST_BYTES = 32 * 1024 * 1024

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and the sort positions of their sampled rows, as JSON objects in ascending order."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    positions: Sequence[str] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.expr(
            f"{key_hash_sql(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        )


def key_hash_sql(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns, or a constant if there are none."""
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def position(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Return a struct that sorts rows by key hash, then by ``order``."""
    return F.expr(f"struct({', '.join([f'{key_hash_sql(keys)} AS _key', *order])})")


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive query execution (AQE) coalescing."""
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> HotKeys:
    """Detect hot keys by sampling one random row from each of a bounded number of buckets."""
    num_buckets = min(SAMPLES_PER_PARTITION * get_shuffle_partitions(rows), MAX_SAMPLES)
    sample = (
        rows.select(position(keys, order).alias("position"))
        .selectExpr(
            "position",
            "rand(2) AS draw",
            f"monotonically_increasing_id() % {2**33} AS n",
        )
        .filter(f"draw * n < {EAGER_SAMPLE_SIZE}")
        .groupBy(F.expr(f"pmod(xxhash64(draw), {num_buckets})"))
        .agg(F.expr("min_by(position, draw) AS position"))
        .orderBy("position")
        .limit(num_buckets)
        .select("position._key", F.to_json("position", JSON_OPTIONS))
        .collect()
    )
    hot_hashes = {
        key
        for key, count in Counter(key for key, _ in sample).items()
        if count >= SAMPLES_OF_HOT_KEY
    }
    return HotKeys(
        keys,
        sorted(hot_hashes),
        [position_json for key, position_json in sample if key in hot_hashes],
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join potentially skewed ``rows`` to a ``lookup`` table with few rows per key.

    Rows with a hot key are salted across all partitions, and their lookup rows are replicated for each salt.
    AQE cannot handle this skew on its own when ``lookup`` is an aggregate on the join keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied lookup rows")
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    num_salts = F.when(hot_keys.holds_row(), get_shuffle_partitions(rows)).otherwise(1)
    salted = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts).cast(
            "int"
        ),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def can_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` to estimate its size and return whether it is small enough to broadcast."""
    size_bytes = rows.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    """Use a broadcast join if ``broadcast`` is true (see :func:`can_broadcast`), otherwise a salted join."""
    return (
        rows.join(F.broadcast(lookup), list(keys), how)
        if broadcast
        else salted_join(rows, lookup, keys, how)
    )
