"""Exact and near-duplicate line removal across a corpus.

Identical lines are deduplicated first, so a line's cost does not depend on how often it occurs. MinHash
buckets generate candidate pairs of distinct lines, exact Jaccard similarity verifies them, and union-find
merges the verified edges into connected components.

A bucket is never expanded into all its pairs. Each member is first compared with one hub, which connects a
group of near duplicates in linear time. Only members that remain disconnected are then compared with the
rest of their bucket, in blocks of bounded size, so no candidate match is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import evaluate_once
from orderflow.llm.arrays import flatten_lists, chunk_by_size
from orderflow.llm.frames import (
    document_key,
    deduplicate_documents,
    store,
    store_temporarily,
)
from orderflow.llm.jaccard import compute_paired_similarities, compute_similarity_matrix
from orderflow.llm.minhash import Banding, find_shared_buckets
from orderflow.llm.union_find import find_components, union_edges
from orderflow.operators.merges import union_tables
from orderflow.operators.skew import salted_join

SIMILARITY_THRESHOLD = 0.8
BLOCK_LINES = 128

# For block sizing, a line counts once per this many characters, capped at the block size.
_LINE_CHARS = 1024
_BYTES_PER_BATCH = 2**17


def dedup_lines(
    docs_df: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    banding: Banding = Banding(),
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Keep only the first line in each group of similar lines, ordered by ``doc_id`` and then position in the text.

    Texts are split on line feeds. Two lines share an edge if their character shingle sets have a Jaccard
    similarity of at least ``threshold``, and each connected component is a group. Blank lines are always kept.

    Returns one row per document with ``row`` (the original columns), the new ``text``, ``n_lines`` (the original
    non-blank line count) and ``n_removed``. Null and empty texts are unchanged. Documents with a null id sort
    last. Rows with the same id and text are deduplicated, and empty input gives empty output.
    """
    with store_temporarily(_get_distinct_lines(docs_df), "lines") as lines_df:
        members_df = store(find_shared_buckets(lines_df, banding), "buckets")
        candidates_df = store(
            lines_df.join(members_df.select("id").distinct(), "id", "left_semi"),
            "suspects",
        )
        components_df = _group_similar_lines(
            members_df, candidates_df, threshold, banding.shingle_chars, block_lines
        )
        retained_lines_df = store(
            _select_lines_to_keep(lines_df, candidates_df.join(components_df, "id")),
            "kept-lines",
        )
    return _rebuild_documents(
        deduplicate_documents(docs_df).join(retained_lines_df, "doc", "left")
    )


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _get_distinct_lines(docs_df: DataFrame) -> DataFrame:
    """Return each distinct non-blank ``line`` with an ``id`` and its first occurrence (``place``).

    Frequent lines get the lowest ids so that they become hubs, as they are the likeliest originals of near duplicates.
    """
    frequency_offset = F.shiftleft(F.log2("copies").cast("long"), 57)
    return (
        docs_df.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(~_is_blank(F.col("line")))
        .groupBy(F.xxhash64("line"), "line")
        .agg(
            F.min(F.struct("doc", "line_no")).alias("place"),
            F.count("*").alias("copies"),
        )
        .select(
            (F.monotonically_increasing_id() - frequency_offset).alias("id"),
            "line",
            "place",
        )
    )


def _select_lines_to_keep(
    lines_df: DataFrame, grouped_lines_df: DataFrame
) -> DataFrame:
    """Return the line numbers to retain (``kept``) for each ``doc``.

    Uses an XOR bitmap: every distinct line sets the bit for its first occurrence, every line in a group clears
    it, and the first line of each group sets it again.
    """
    first_lines_df = grouped_lines_df.groupBy("component").agg(
        F.min("place").alias("place")
    )
    bit_flips_df = union_tables(
        df.select("place.*") for df in (lines_df, grouped_lines_df, first_lines_df)
    )
    key_cols = bit_flips_df.select("doc.*").columns
    line_numbers_sql = "filter(sequence(low, low + 63), n -> getbit(bits, n - low) = 1)"
    return (
        bit_flips_df.selectExpr(
            "doc.*",
            "line_no - line_no % 64 AS low",
            "shiftleft(1L, line_no % 64) AS bit",
        )
        .groupBy(*key_cols, "low")
        .agg(F.bit_xor("bit").alias("bits"))
        .groupBy(F.struct(*key_cols).alias("doc"))
        .agg(F.expr(f"flatten(collect_list({line_numbers_sql})) AS kept"))
    )


def _rebuild_documents(docs_df: DataFrame) -> DataFrame:
    lines = F.col("lines")
    blank_indices = F.col("blank")
    retained_indices = F.coalesce("kept", F.array())
    n_lines = F.coalesce(
        F.array_size(lines) - F.array_size(blank_indices), F.lit(0)
    ).cast("long")
    text = F.array_join(
        F.transform(
            F.sort_array(F.concat(retained_indices, blank_indices)), lambda i: lines[i]
        ),
        "\n",
    )
    return (
        docs_df.withColumn("lines", evaluate_once(F.split("row.text", "\n")))
        .withColumn(
            "blank",
            F.array_compact(
                F.transform(lines, lambda line, i: F.when(_is_blank(line), i))
            ),
        )
        .select(
            "row",
            text.alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size(retained_indices)).alias("n_removed"),
        )
    )


def _group_similar_lines(
    members_df: DataFrame,
    candidates_df: DataFrame,
    threshold: float,
    width: int,
    block_lines: int,
) -> DataFrame:
    """Return ``id`` and ``component`` for each line that has a verified edge."""
    hubs_df = members_df.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.count("*").alias("size")
    )
    non_hubs_df = store(
        salted_join(members_df, hubs_df, ["bucket"]).filter("id != hub"), "buckets"
    )
    lines_df = candidates_df.select("id", "line")
    pairs_df = (
        non_hubs_df.select("id", "hub")
        .distinct()
        .join(lines_df, "id")
        .join(lines_df.toDF("hub", "hub_line"), "hub")
    )
    hub_edges_df = store(
        pairs_df.mapInArrow(
            partial(_find_hub_edges, threshold, width), "a long, b long"
        ),
        "links",
    )

    line_sizes_df = lines_df.selectExpr(
        "id", f"least(ceil(length(line) / {_LINE_CHARS}), {block_lines}) AS room"
    )
    labelled_df = line_sizes_df.join(
        find_components(hub_edges_df).toDF("id", "component"), "id", "left"
    )
    labelled_df = labelled_df.withColumn("component", F.coalesce("component", "id"))
    remaining_df = store(
        non_hubs_df.filter("size > 2").select("bucket", "id").join(labelled_df, "id"),
        "buckets",
    )
    block_pairs_df = _build_block_pairs(remaining_df, lines_df, block_lines)
    block_edges_df = block_pairs_df.mapInArrow(
        partial(_find_block_pair_edges, threshold, width), "a long, b long"
    )
    return find_components(hub_edges_df.union(block_edges_df)).toDF("id", "component")


def _build_block_pairs(
    members_df: DataFrame, lines_df: DataFrame, block_lines: int
) -> DataFrame:
    """Build the comparisons left after the hub pass, as rows of up to two blocks of ``lines`` and their ``components``.

    Members of a bucket's largest component need not be compared with each other, so only blocks from the other
    components (``stray_blocks``) are paired with every block.
    """
    unresolved_buckets_df = (
        members_df.groupBy("bucket", "component")
        .agg(F.sum("room").alias("room"))
        .groupBy("bucket")
        .agg(
            F.sum("room").alias("room"),
            F.max(F.struct("room", "component")).alias("main"),
        )
        .filter("main.room < room")
        .selectExpr(
            "bucket",
            f"IF(room > {block_lines}, main.component, NULL) AS main",
            f"IF(room > {block_lines}, ceil(main.room / {block_lines}), 0) AS main_blocks",
            f"ceil((room - main.room) / {block_lines}) AS stray_blocks",
        )
    )
    block_assignments_df = salted_join(
        members_df, unresolved_buckets_df, ["bucket"]
    ).selectExpr(
        "bucket",
        "id",
        "component",
        "IF(component = main, stray_blocks + pmod(hash(id), main_blocks), pmod(hash(id), stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + IF(component = main, 0, main_blocks) - 1)) AS other",
    )
    return (
        block_assignments_df.join(lines_df, "id")
        .groupBy(
            "bucket",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(F.collect_list(F.struct("component", "line")).alias("members"))
        .selectExpr("members.component AS components", "members.line AS lines")
    )


def _find_hub_edges(
    threshold: float, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.add(
            pc.binary_length(batch["line"]), pc.binary_length(batch["hub_line"])
        ).to_numpy()
        for pairs in (batch[chunk] for chunk in chunk_by_size(sizes, _BYTES_PER_BATCH)):
            lines, hub_lines = (
                pairs[name].to_numpy(zero_copy_only=False)
                for name in ("line", "hub_line")
            )
            edges = pairs.select(["hub", "id"]).filter(
                compute_paired_similarities(lines, hub_lines, width) >= threshold
            )
            yield edges.rename_columns(["a", "b"])


def _find_block_pair_edges(
    threshold: float, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the edges between the components in each block pair."""
    for batch in batches:
        offsets, forests = np.cumsum(batch["lines"].value_lengths())[:-1], [
            np.zeros((2, 0), np.int64)
        ]
        for labels, lines in zip(
            *(
                np.split(flatten_lists(batch[name]), offsets)
                for name in ("components", "lines")
            )
        ):
            src, dst = np.nonzero(
                (compute_similarity_matrix(lines, width) >= threshold)
                & (labels[:, None] < labels)
            )
            if len(src):
                forests.append(np.array(union_edges(labels[src], labels[dst])))
        nodes, roots = np.concatenate(forests, axis=1)
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
