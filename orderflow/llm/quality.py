"""Quality classifier that predicts graded ratings from hashed text features using ordinal regression.

One weight vector, shared by all grades, scores each text, and ordered thresholds convert the score into a
probability for each grade. The features are the presence of words and stems, the frequencies of character-class
bigrams (lowercase, uppercase, digits, each punctuation mark), and repetition rates.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.arrays import (
    to_list_array,
    distinct,
    flatten_lists,
    split_words,
    hash_uint64,
    iter_utf8_bytes,
)
from orderflow.llm.frames import take_bounded_sample, store
from orderflow.llm.ordinal import fit_cumulative_link, compute_tail_probabilities
from orderflow.session import session_settings

MAX_EXAMPLES = 20_000
MAX_WORDS = 10_000

_SPARSE_VECTOR_SCHEMA = "features array<int>, values array<float>"

# Each example has about a thousand features, so use small Arrow batches to limit task memory.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "256"}

# Each entry is a character class. All other characters, including lowercase letters, share a default class.
_CHAR_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    *string.punctuation,
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES, 1)
            if chr(code) in chars
        ),
        0,
    )
    for code in range(256)
)
_NUM_CLASSES = len(_CHAR_CLASSES) + 1

# Weight layout: two repetition features, one feature per character-class pair, then hashed words.
_PAIR_FEATURE_OFFSET = 2
_WORD_FEATURE_OFFSET = _PAIR_FEATURE_OFFSET + _NUM_CLASSES**2
_NUM_WEIGHTS = 2**20

# Word prefixes of these byte lengths are features too, so the model generalizes across inflections.
_STEM_BYTES = (4, 5, 6, 7)

# Relative frequencies are small, so scale them to be comparable to word features under the same penalty.
_SHARE_SCALE = 10


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending ``grades``, a threshold for each but the lowest, and ``features`` with their ``weights``.

    ``leanings`` holds each feature's polarity: 1 for high-grade words, -1 for low-grade words and 0 for other features.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    leanings: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = 0.02,
    noise: float = 0.05,
    min_g_statistic: float = 13,
) -> QualityModel:
    """Fit the model to a sample of at most ``max_examples`` of the ``ratings`` (``doc_id``, numeric ``grade``).

    A word is selected only if the G statistic of its grade distribution reaches ``min_g_statistic`` and ranks in the
    top :data:`MAX_WORDS`; otherwise the many rare words in a long text would outweigh the few informative ones.
    ``penalty`` and ``noise`` are passed to :func:`~orderflow.llm.ordinal.fit_cumulative_link`.

    Ratings with nulls, no matching document, or blank text are ignored. Ratings are deduplicated, so each distinct
    grade for a document counts once. With fewer than two grades, the returned model has no weights.
    """
    with session_settings(docs.sparkSession, _SMALL_BATCH_SETTINGS):
        examples_df = store(
            _sample_training_examples(docs, ratings, max_examples), "examples"
        )
    feature_counts = dict(
        examples_df.groupBy("grade").agg(F.sum(F.size("features"))).collect()
    )
    grades = np.array(sorted(feature_counts))
    if len(grades) < 2:
        return QualityModel(
            grades, np.zeros(0), np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        )

    words = (
        _select_informative_words(examples_df, feature_counts, min_g_statistic)
        .toArrow()
        .sort_by("feature")
    )
    selected_features = np.append(
        np.arange(_WORD_FEATURE_OFFSET), words["feature"].to_numpy()
    )
    polarities = np.append(
        np.zeros(_WORD_FEATURE_OFFSET, int), words["leaning"].to_numpy()
    )

    @F.arrow_udf(_SPARSE_VECTOR_SCHEMA)
    def select_features(features: pa.Array, values: pa.Array) -> pa.Array:
        columns = pc.index_in(
            features.flatten(), pa.array(selected_features, pa.int32())
        )
        lengths = np.bincount(
            pc.list_parent_indices(features).filter(columns.is_valid()),
            minlength=len(features),
        )
        return _to_sparse_vectors(
            columns.drop_null(), values.flatten().filter(columns.is_valid()), lengths
        )

    training_df = examples_df.withColumn(
        "row", select_features("features", "values")
    ).select("doc_id", "grade", "row.*")
    with session_settings(docs.sparkSession, _SMALL_BATCH_SETTINGS):
        matrix = training_df.toArrow().sort_by(
            [("doc_id", "ascending"), ("grade", "ascending")]
        )
    rows = pc.list_parent_indices(matrix["features"]).to_numpy()
    columns = flatten_lists(matrix["features"]).astype(int)
    values = _normalize_by_polarity(
        rows, polarities[columns], flatten_lists(matrix["values"])
    )
    labels = grades.searchsorted(matrix["grade"].to_numpy())
    weights, thresholds = fit_cumulative_link(
        rows, columns, values, labels, penalty, noise
    )
    return QualityModel(
        grades,
        thresholds,
        selected_features[: len(weights)],
        polarities[: len(weights)],
        weights,
    )


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``grade``, ``features`` and ``values`` for a bounded sample of the ratings."""

    @F.arrow_udf(_SPARSE_VECTOR_SCHEMA)
    def featurize(texts: pa.Array) -> pa.Array:
        features, values = zip(*map(_extract_features, iter_utf8_bytes(texts)))
        return _to_sparse_vectors(
            np.concatenate(features), np.concatenate(values), list(map(len, features))
        )

    valid_df = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    sample_df = take_bounded_sample(
        valid_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
        max_examples,
        "doc_id",
        "grade",
    )
    texts_df = (
        docs.select("doc_id", "text")
        .filter(F.col("text").rlike(r"\S"))
        .join(F.broadcast(sample_df), "doc_id")
    )
    features_df = texts_df.groupBy("doc_id", "grade").agg(
        featurize(F.min("text")).alias("row")
    )
    return features_df.select("doc_id", "grade", "row.*")


def _select_informative_words(
    examples_df: DataFrame, feature_counts: dict[float, int], min_g_statistic: float
) -> DataFrame:
    """Return ``feature`` and ``leaning`` for the words whose grade distribution differs most from the overall one."""
    priors = {
        grade: count / sum(feature_counts.values())
        for grade, count in feature_counts.items()
    }
    prior = F.map_from_arrays(F.lit(list(priors)), F.lit(list(priors.values())))[
        F.col("grade")
    ]
    n = F.col("count")
    g_statistic = 2 * (F.sum(n * F.log(n / prior)) - F.sum(n) * F.log(F.sum(n)))
    is_above_mean = F.sum(n * F.col("grade")) / F.sum(n) > sum(
        grade * p for grade, p in priors.items()
    )
    return (
        examples_df.select("grade", F.explode("features").alias("feature"))
        .filter(F.col("feature") >= _WORD_FEATURE_OFFSET)
        .groupBy("feature", "grade")
        .count()
        .groupBy("feature")
        .agg(
            g_statistic.alias("evidence"),
            F.when(is_above_mean, 1).otherwise(-1).alias("leaning"),
        )
        .filter(F.col("evidence") >= min_g_statistic)
        .orderBy(F.desc("evidence"), "feature")
        .limit(MAX_WORDS)
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, confidence: float = 0.5
) -> DataFrame:
    """Score each row's full text and add ``expected_grade``, ``tail_probability`` and ``keep``, without a shuffle.

    The tail probability is P(grade >= ``min_grade``), and ``keep`` is true if it is at least ``confidence``.
    Null or blank text gets the lowest grade. A model trained on no ratings keeps every row and returns a null
    expected grade. Existing columns with these names are overwritten.
    """

    @F.arrow_udf("expected double, tail double")
    def predict_grade(texts: pa.Array) -> pa.Array:
        weights = np.zeros(_NUM_WEIGHTS)
        polarities = np.zeros(_NUM_WEIGHTS, np.int8)
        weights[model.features], polarities[model.features] = (
            model.weights,
            model.leanings,
        )
        scores = [
            (
                weights[features]
                @ _normalize_by_polarity(0, polarities[features], values)
                if len(features)
                else -np.inf
            )
            for features, values in map(_extract_features, iter_utf8_bytes(texts))
        ]
        tail_probs = compute_tail_probabilities(np.array(scores), model.thresholds)
        expected = -np.diff(tail_probs) @ model.grades
        tail_prob = tail_probs[:, model.grades.searchsorted(min_grade)]
        return pa.StructArray.from_arrays([expected, tail_prob], ["expected", "tail"])

    prediction = (
        predict_grade("text")
        if len(model.grades)
        else F.expr("named_struct('expected', double(NULL), 'tail', 1D)")
    )
    expected = prediction["expected"]
    tail_prob = prediction["tail"]
    return docs.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "keep": tail_prob >= confidence,
        }
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, confidence: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`grade_documents` marks ``keep``, with their original columns."""
    graded_df = grade_documents(
        docs.select(F.struct("*").alias("row"), "text"), model, min_grade, confidence
    )
    return graded_df.filter("keep").select("row.*")


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and values for a text."""
    if not text or text.isspace():
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    words, stems = _hash_words_and_stems(text)
    bigrams = words[:-1] << 32 | words[1:]
    four_grams = np.sort(hash_uint64(bigrams[:-2]) ^ bigrams[2:])
    adjacent_repeats, repeated_phrases = (
        np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in (words, four_grams)
    )
    # Smooth the denominators by 10 so that a single occurrence in a short text does not inflate the rate.
    repetition_rates = np.array([adjacent_repeats, repeated_phrases]) / (
        len(words) + 10
    )

    classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8).astype(np.uint16)
    pair_counts = np.bincount(classes[:-1] * _NUM_CLASSES + classes[1:])
    pairs = np.flatnonzero(pair_counts)
    frequencies = (
        np.append(repetition_rates, pair_counts[pairs] / (len(text) + 10))
        * _SHARE_SCALE
    )

    word_buckets = distinct(
        np.append(words, stems) % (_NUM_WEIGHTS - _WORD_FEATURE_OFFSET)
    )
    features = np.concatenate(
        [
            np.arange(_PAIR_FEATURE_OFFSET),
            pairs + _PAIR_FEATURE_OFFSET,
            word_buckets + _WORD_FEATURE_OFFSET,
        ],
        dtype=np.int32,
    )
    return features, np.append(frequencies, np.ones(len(word_buckets))).astype(
        np.float32
    )


def _hash_words_and_stems(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in text order, and the stem hashes."""
    words = split_words(text.lower())
    prefixes = distinct(np.array(words, "S8").view("<u8"))
    stems = [
        prefixes[prefixes >= 256 ** (size - 1)] % 256**size for size in _STEM_BYTES
    ]
    return np.fromiter(map(zlib.crc32, words), np.uint64), hash_uint64(
        np.concatenate(stems)
    )


def _normalize_by_polarity(
    rows: np.ndarray | int, polarities: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """L2-normalize each text's word features per polarity, so ten negative words give the same grade as two."""
    groups = rows * 3 + polarities + 1
    return np.where(
        polarities == 0, values, values / np.sqrt(np.bincount(groups)[groups])
    )


def _to_sparse_vectors(
    features: ArrayLike, values: ArrayLike, lengths: ArrayLike
) -> pa.Array:
    return pa.StructArray.from_arrays(
        [to_list_array(features, lengths), to_list_array(values, lengths)],
        ["features", "values"],
    )
