"""Secret scanning that uses corpus-wide counts to distinguish copied examples from real credentials.

A key shared by many unrelated owners comes from documentation. A high-entropy key with a single owner
is probably live. Only built-in Spark functions are used, and secrets are hashed before they leave the
task that found them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.expressions import evaluate_once
from orderflow.llm.frames import store
from orderflow.operators.skew import salted_join


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret. Capture ``group`` holds the secret and must end where the match ends.

    Matches are leftmost and do not overlap; those whose secret is shorter than ``shortest`` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# Words that mark a value as a placeholder rather than a real secret.
PLACEHOLDER_PATTERN = (
    "example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx"
)

# Minimum entropy, in bits per character, for a value to look random. A random 16-character hex string has about 3.2.
MIN_ENTROPY_BITS = 2.75


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_repos: int = 5,
    min_example_owners: int = 3,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row, with findings sorted by start offset, then detector.

    A finding has the ``start`` and ``end`` of the match (zero-based code points, end exclusive), ``kind``,
    ``secret_start``, ``secret_sha256``, the corpus-wide ``n_repositories`` and ``n_owners`` counts for that
    secret, and the first ``verdict`` that applies:

    - ``example``: found in at least ``min_example_repos`` repositories of at least ``min_example_owners`` owners;
    - ``weak``: a placeholder, all digits, or low entropy;
    - ``live``: found under only one owner;
    - ``shared``: anything else; needs manual review.

    Null or empty text has no findings. Null counts as a distinct owner, or as a distinct repository of its owner.
    Duplicate rows each get their findings without inflating the counts. Empty input gives empty output.
    """
    scanned = store(_extract_candidates(docs, repository, owner, detectors), "secrets")
    candidates = scanned.select(
        "row_no", "doc_id", "repository", "owner", F.inline("candidates")
    )
    secret_counts = candidates.groupBy("secret_sha256").agg(
        F.count_distinct(F.struct("owner", "repository")).alias("n_repositories"),
        F.count_distinct(F.struct("owner")).alias("n_owners"),
    )
    is_example = (F.col("n_repositories") >= min_example_repos) & (
        F.col("n_owners") >= min_example_owners
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "weak")
        .when(F.col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    fields = (
        "start",
        "detector",
        "kind",
        "end",
        "secret_start",
        "secret_sha256",
        "n_repositories",
        "n_owners",
    )
    classified = (
        salted_join(candidates, secret_counts, ["secret_sha256"])
        .groupBy("row_no", "doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*fields, verdict.alias("verdict")))
            ).alias("findings")
        )
        .drop("row_no")
    )
    return classified.union(
        scanned.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )


def _extract_candidates(
    docs: DataFrame, repository: str, owner: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Extract candidate secrets in a single pass, replacing each text with its candidates' offsets and hashes."""
    text = F.coalesce("text", F.lit(""))
    matches = F.array(
        *(
            F.regexp_extract_all(text, F.lit(detector.pattern), 0)
            for detector in detectors
        )
    )
    renamed = docs.select("doc_id", text, repository, owner).toDF(
        "doc_id", "text", "repository", "owner"
    )
    candidate_arrays = (
        _locate_matches(F.col("matches")[i], i, detector)
        for i, detector in enumerate(detectors)
    )
    return renamed.withColumn("matches", evaluate_once(matches)).select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        "repository",
        "owner",
        F.concat(*candidate_arrays).alias("candidates"),
    )


def _locate_matches(matches: Column, detector_index: int, detector: Detector) -> Column:
    """Convert a detector's matches to candidates. End offsets are the cumulative lengths of gaps and matches."""

    def build_candidate(match: Column, end: Column) -> Column:
        secret = (
            F.regexp_extract(match, detector.pattern, detector.group)
            if detector.group
            else match
        )
        candidate = F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            end.alias("end"),
            (end - F.length(secret)).alias("secret_start"),
            F.sha2(secret, 256).alias("secret_sha256"),
            _has_high_entropy(secret).alias("looks_random"),
        )
        return F.when(F.length(secret) >= detector.shortest, candidate)

    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(matches))
    ends = _prefix_sums(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        F.size(matches),
    )
    return F.when(
        F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, build_candidate))
    ).otherwise(F.array())


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by doubling the stride, since appending to an array would copy it for every element."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    strides = F.transform(
        F.sequence(F.lit(0), F.log2(count).cast("int")),
        lambda step: F.pow(2.0, step).cast("int"),
    )
    return F.aggregate(strides, values, add_shifted)


def _has_high_entropy(secret: Column) -> Column:
    def looks_random(value: Column) -> Column:
        def add_entropy_term(acc: Column, character: Column) -> Column:
            probability = 1 - F.length(F.replace(value, character)) / F.length(value)
            return acc - probability * F.log2(probability)

        entropy = F.aggregate(
            F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
        )
        return (entropy >= MIN_ENTROPY_BITS) & ~value.rlike(
            f"(?i)^[0-9]+$|{PLACEHOLDER_PATTERN}"
        )

    # Wrap the secret in an array so that it is evaluated once rather than once per character.
    return F.exists(F.array(secret), looks_random)
