"""URL filtering as a sort-merge range join, for rule lists of any length.

With its labels reversed, a host shares a prefix with all its subdomains, as does a rule's path with the
paths below it. In sorted order, keys with a common prefix form an interval, and any two such intervals are
nested or disjoint. One sweep over the sorted rules and URLs therefore finds the stack of intervals that
contain each URL. The sweeps are window functions over evenly sized segments, so a very large host does not
cause skew, and neither side is broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.frames import store
from orderflow.operators.ordered import latest, running_sum, with_ordered_measures

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key that starts with the prefix.
_UPPER_BOUND_SUFFIX = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``pages`` has ``page_id`` and ``url``. The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z
    lowercased; the path follows it up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's. Precedence goes to the longest combined host and path, then to the longer host, and
    then, for the same host and path, to the blocking rule. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A rule without a host or a verdict is ignored, and one without a path matches every path.
    Duplicate pages are preserved, and empty input gives empty output.
    """
    urls = store(_parse_urls(pages), "urls")
    intervals = store(_add_nesting_depth(_build_prefix_intervals(rules)), "url-rules")
    depths = dict(intervals.groupBy(F.isnull("rule")).agg(F.max("depth")).collect())
    hosts = intervals.filter("rule IS NULL")
    paths = intervals.filter("rule IS NOT NULL")

    # A URL enters the second sweep once per matching rule host, or once if none matches.
    by_host = _sweep_intervals(
        urls.select("page", _host_key("page.host").alias("key")),
        hosts,
        depths.get(True, 0),
    )
    host_matches = by_host.select("page", F.explode_outer("stack").alias("host"))
    probes = store(
        host_matches.select(
            "page", _path_key(F.col("host.key"), "page.path").alias("key")
        ),
        "urls",
    )
    by_path = _sweep_intervals(probes, paths, depths.get(False, 0))

    best_matches = by_path.groupBy("page").agg(
        F.max(F.array_max("stack.rule")).alias("rule")
    )
    verdict = F.coalesce("rule.verdict", F.lit(default)).alias("verdict")
    return best_matches.select(
        "page.page_id",
        "page.host",
        "page.path",
        F.col("rule.name").alias("rule"),
        verdict,
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    return pages.select(
        F.struct(
            row_no, "page_id", _lower_ascii(host).alias("host"), path.alias("path")
        ).alias("page")
    )


def _host_key(host_col: str) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``; the trailing dot prevents matching ``examples.com``."""
    return F.concat(
        F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(host_key: Column, path_col: str) -> Column:
    """Build a path's sort key. Hosts contain no slash, so it cannot overlap host keys or other hosts' path keys."""
    return F.concat(F.lit(b"/"), host_key, F.lit(b"/"), F.col(path_col).cast("binary"))


def _build_prefix_intervals(rules: DataFrame) -> DataFrame:
    """Build a prefix key per rule, plus one per host with a null ``rule``. The greatest ``rule`` takes precedence."""
    unique_rules = (
        rules.dropna(subset=["host", "verdict"])
        .filter(~F.col("host").contains("/"))
        .groupBy(
            _lower_ascii("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(
            F.max_by("verdict", F.struct(F.col("verdict") == BLOCK, "verdict")).alias(
                "verdict"
            )
        )
    )
    rule = F.expr(
        "struct(length(host || path) AS length, length(host) AS host_length, host || path AS name, verdict)"
    )
    paths = unique_rules.select(
        _path_key(_host_key("host"), "path").alias("key"), rule.alias("rule")
    )
    return paths.unionByName(
        unique_rules.select(_host_key("host").alias("key")).distinct(),
        allowMissingColumns=True,
    )


def _add_nesting_depth(intervals: DataFrame) -> DataFrame:
    """Add ``depth``, the stack height after each interval is pushed: the running count of starts minus ends."""
    ends = intervals.select(
        F.concat("key", F.lit(_UPPER_BOUND_SUFFIX)).alias("key"),
        F.lit(-1).alias("step"),
    )
    bounds = store(
        intervals.withColumn("step", F.lit(1)).unionByName(
            ends, allowMissingColumns=True
        ),
        "url-rules",
    )
    return (
        with_ordered_measures(bounds, [], ["key"], depth=running_sum("step"))
        .filter("step = 1")
        .drop("step")
    )


def _sweep_intervals(
    probes: DataFrame, intervals: DataFrame, max_depth: int
) -> DataFrame:
    """Return each ``page`` with the ``stack`` of intervals that contain its ``key``, outermost first.

    Each level of the stack holds the interval last pushed at that depth, unless it has already ended.
    """
    pushes = intervals.select("key", "depth", F.struct("key", "rule").alias("pushed"))
    # A push has a null row number, so it sorts before pages with the same key.
    events = pushes.unionByName(
        probes.withColumn("row_no", F.col("page.row_no")), allowMissingColumns=True
    )
    levels = {
        f"level{depth}": latest(f"IF(depth = {depth}, pushed, NULL)")
        for depth in range(1, max(max_depth, 1) + 1)
    }
    with_levels = with_ordered_measures(events, [], ["key", "row_no"], **levels).filter(
        "page IS NOT NULL"
    )
    open_intervals = F.filter(
        F.array(*levels),
        lambda level: F.col("key") < F.concat(level["key"], F.lit(_UPPER_BOUND_SUFFIX)),
    )
    return with_levels.select("page", open_intervals.alias("stack"))
