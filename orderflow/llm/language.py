"""Language identification with bit-sliced Bloom filters.

Every language has a Bloom filter of its typical byte n-grams. The filters share their size and hash
functions and are stored slot by slot, one bit per language. ANDing an n-gram's slots therefore gives the
bitmask of all languages that contain it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.arrays import (
    to_list_array,
    count_set_bits,
    iter_byte_windows,
    split_words,
    hash_uint64,
    iter_utf8_bytes,
)
from orderflow.llm.frames import store

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_HASHES = 3
_SLOTS_PER_NGRAM = 10
_MOST_SLOTS = 2**22
_NGRAMS_PER_BATCH = 2**22


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending training data size.

    Bit ``n % 8`` of ``slices[n // 8]`` holds the filter for ``languages[n]``.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    slices: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each filter."""
        return (
            count_set_bits(self.slices)[: len(self.languages)] / self.slices.shape[1]
        ) ** _NUM_HASHES

    def claimed_shares(self, text: bytes) -> np.ndarray:
        """Return the fraction of a lowercase text's n-grams that match each filter."""
        hits = np.zeros(len(self.languages))
        ngram_count = 0
        for ngrams in _extract_ngrams(text, self.orders):
            masks = np.bitwise_and.reduce(
                self.slices.take(_hash_to_slots(ngrams, self.slices.shape[1]), axis=1),
                axis=1,
            )
            hits += count_set_bits(masks)[: len(hits)]
            ngram_count += len(ngrams)
        return hits / max(ngram_count, 1)


def train_language_filters(
    examples_df: DataFrame,
    orders: tuple[int, ...] = (3, 5),
    min_freq: float = 1e-6,
    min_freq_ratio: float = 0.25,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all rows in ``examples_df`` (``text`` and ``lang``).

    An n-gram is typical of a language if its relative frequency there is at least ``min_freq``, and at least
    ``min_freq_ratio`` times its relative frequency in any other language. The first rule bounds the filter size
    regardless of corpus size. The second stops quotations and wrong labels from adding every n-gram to every filter.

    Rows with a null language or text are ignored, and duplicate rows are counted each time. With no examples, the
    result has no languages. Raises ``ValueError`` for more than :data:`MAX_LANGUAGES` languages, which caps the
    filters at 128 MiB.
    """
    labelled_df = examples_df.select("lang", "text").dropna()
    partial_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, orders), "lang string, ngram long, n long"
    )
    counts_df = store(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams"
    )
    lang_stats = counts_df.groupBy("lang").agg(
        F.sum("n").alias("total"), F.count("*").alias("kinds")
    )
    lang_stats = (
        lang_stats.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")
    if not lang_stats:
        return LanguageFilters((), orders, np.zeros((1, 1), np.uint8))

    max_ngrams = min(max(row.kinds for row in lang_stats), 1 / min_freq)
    slot_count = min(2 ** int(_SLOTS_PER_NGRAM * max_ngrams).bit_length(), _MOST_SLOTS)

    @F.arrow_udf("array<long>")
    def compute_slots(ngrams: pa.Array) -> pa.Array:
        return to_list_array(
            _hash_to_slots(ngrams.to_numpy().view(np.uint64), slot_count).T.ravel(),
            [_NUM_HASHES] * len(ngrams),
        )

    lang_index = (
        F.array_position(F.lit([row.lang for row in lang_stats]), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    freq = F.col("n") / F.lit([float(row.total) for row in lang_stats])[lang_index]
    typical_ngrams_df = (
        counts_df.select("ngram", lang_index.alias("number"), freq.alias("share"))
        .withColumn("best", F.max("share").over(Window.partitionBy("ngram")))
        .filter(
            F.col("share")
            >= F.greatest(F.lit(min_freq), F.col("best") * min_freq_ratio)
        )
    )
    set_bits_df = typical_ngrams_df.select(
        "number", F.explode(compute_slots("ngram")).alias("slot")
    )
    return LanguageFilters(
        tuple(row.lang for row in lang_stats),
        orders,
        _build_bit_slices(set_bits_df, len(lang_stats), slot_count),
    )


def _build_bit_slices(
    set_bits_df: DataFrame, language_count: int, slot_count: int
) -> np.ndarray:
    """Aggregate each language's filter into bitmap pages in Spark, then interleave them on the driver."""
    position = F.col("slot") + 1
    pages = set_bits_df.groupBy("number", F.bitmap_bucket_number(position) - 1)
    slices = np.zeros((-(-language_count // 8), slot_count), np.uint8)
    for lang_index, page, bitmap in pages.agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(position))
    ).collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[
            :slot_count
        ]
        slices[lang_index // 8, page * len(bits) : (page + 1) * len(bits)] |= bits << (
            lang_index % 8
        )
    return slices


def identify_languages(docs_df: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full text and without a shuffle.

    The score is the fraction of the text's n-grams that are typical of the language, corrected for the filter's
    false positive rate. The highest-scoring language is chosen, with ties going to the one with more training
    data. A text that is null or has no letters gets ``und`` and 0, as does every text if ``filters`` has no
    languages. Existing columns with these names are overwritten.
    """
    if not filters.languages:
        return docs_df.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    false_positive_rates = filters.false_positive_rates()

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        hit_rates = np.array(
            [
                filters.claimed_shares(text)
                for text in iter_utf8_bytes(pc.utf8_lower(texts))
            ]
        )
        scores = np.clip(
            (hit_rates - false_positive_rates) / (1 - false_positive_rates), 0, 1
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        best_lang = pc.if_else(
            has_letter,
            pa.array(filters.languages).take(scores.argmax(axis=1)),
            UNDETERMINED,
        )
        best_score = pc.if_else(has_letter, scores.max(axis=1), 0.0)
        return pa.StructArray.from_arrays(
            [best_lang, best_score], ["lang_pred", "score"]
        )

    prediction = predict("text")
    return docs_df.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _extract_ngrams(text: bytes, orders: tuple[int, ...]) -> Iterator[np.ndarray]:
    normalized_text = b" %b " % b" ".join(split_words(text))
    return (
        ngrams
        for order in orders
        for ngrams in iter_byte_windows(normalized_text, order)
    )


def _hash_to_slots(ngrams: np.ndarray, slot_count: int) -> np.ndarray:
    """Return one row of slots per hash function, using double hashing. ``slot_count`` must be a power of two."""
    hashes = hash_uint64(ngrams).view(np.int64)
    slots, stride = [hashes], (hashes >> 32) | 1
    while len(slots) < _NUM_HASHES:
        slots.append(slots[-1] + stride)
    return np.array(slots) & (slot_count - 1)


def _count_ngrams(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts from a bounded buffer, for Spark to sum."""
    buffers, buffered_count = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            lang, arrays = buffers.popitem()
            ngrams, counts = np.unique(np.concatenate(arrays), return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "ngram": ngrams.view(np.int64),
                    "n": counts,
                }
            )

    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), iter_utf8_bytes(pc.utf8_lower(batch["text"]))
        ):
            for ngrams in _extract_ngrams(text, orders):
                buffers[lang].append(ngrams)
                buffered_count += len(ngrams)
                if buffered_count >= _NGRAMS_PER_BATCH:
                    yield from flush_counts()
                    buffered_count = 0
    yield from flush_counts()
