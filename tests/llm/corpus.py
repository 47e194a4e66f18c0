"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "id",
    "line",
    "place",
    "kept",
    "bucket",
    "score",
    "keep",
    "rate",
    "component",
    "a.b",
]

SYLLABLES = {
    "north": ["sk", "ald", "fjor", "vik", "heim", "ström", "berg", "ny"],
    "south": ["la", "mi", "que", "ción", "do", "ra", "ito", "be"],
    "east": ["ко", "ра", "вич", "ско", "да", "ми", "лов", "не"],
}


def generate_text(seed: int, num_words: int = 60, language: str = "north") -> str:
    """Generate random words in one of three synthetic languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


VERY_LONG_TEXT = generate_text(0, 300_000)

# Null, empty, whitespace-only and very long texts, a null id, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t\n"),
    (9004, VERY_LONG_TEXT),
    (None, generate_text(9005)),
    (9006, generate_text(9006)),
    (9006, generate_text(9006)),
    (9006, generate_text(9007)),
    (9008, "😀 12 ?"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame, filling missing fields with null and adding ``CONFLICTING_COLUMNS``."""
    return frame(spark, DOCUMENT_SCHEMA, rows).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching Spark's default ordering."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
