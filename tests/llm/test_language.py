"""Tests for language identification: held-out accuracy and edge cases."""

import numpy as np
import pytest

from orderflow.llm import language
from orderflow.llm.jobs import predict_document_languages, read_table
from orderflow.llm.language import identify_languages, train_language_filters
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, generate_text
from tests.support import data_dir, collect_sorted, get_physical_plan

LABELLED_EXAMPLES = [
    (seed, generate_text(seed, language=name), name)
    for name in SYLLABLES
    for seed in range(40)
]


def test_held_out_accuracy(spark):
    ground_truth = read_table(spark, data_dir("sf0.01"), "documents")
    predictions = (
        predict_document_languages(spark, data_dir("sf0.01"))
        .join(ground_truth, "doc_id")
        .filter("held_out")
    )
    ((row_count, accuracy),) = collect_sorted(
        predictions, "count(*)", "avg(int(lang = lang_pred))"
    )
    assert 150 < row_count < 250
    assert accuracy >= 0.98


def test_handles_label_noise_and_edge_case_texts(spark):
    mislabelled = [
        (seed, generate_text(seed, language="south"), "north") for seed in range(3)
    ]
    filters = train_language_filters(
        make_documents_df(
            spark,
            [*LABELLED_EXAMPLES, *mislabelled, *EDGE_CASE_ROWS, (1, None, "mute")],
        )
    )
    unseen = [
        (1, generate_text(99, 2, "south").upper()),
        (2, generate_text(99, 2, "east").upper(), "north"),
        (3, "ψψψ"),
    ]
    predictions = identify_languages(
        make_documents_df(spark, unseen + EDGE_CASE_ROWS), filters
    )

    assert collect_sorted(predictions, "doc_id", "lang_pred", "round(score)") == [
        (None, "north", 1),
        (1, "south", 1),
        (2, "east", 1),
        (3, filters.languages[0], 0),
        *((doc_id, "und", 0) for doc_id in (9001, 9002, 9003)),
        (9004, "north", 1),
        *[(9006, "north", 1)] * 3,
        (9008, "und", 0),
    ]
    assert "Exchange" not in get_physical_plan(predictions)
    assert get_physical_plan(predictions).count("predict(") == 1


def test_corrects_for_false_positives_in_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(language, "_MOST_SLOTS", 2**11)
    short_examples = [
        (doc_id, f"{letter * 4} {letter * 3}", letter)
        for doc_id, letter in enumerate("pqtuwxyzc")
    ]
    filters = train_language_filters(
        make_documents_df(spark, LABELLED_EXAMPLES[:40] + short_examples)
    )
    noise = (
        np.random.default_rng(1)
        .integers(ord("a"), ord("z"), 20_000, np.uint8)
        .tobytes()
    )
    assert filters.claimed_shares(noise) == pytest.approx(
        filters.false_positive_rates(), abs=0.03
    )

    mostly_noise = noise[:3000].decode() + " zzzz zzz" * 150
    assert filters.claimed_shares(
        mostly_noise.encode()
    ).argmax() == filters.languages.index("north")
    assert collect_sorted(
        identify_languages(make_documents_df(spark, [(1, mostly_noise)]), filters),
        "lang_pred",
    ) == [("z",)]


def test_predicts_undetermined_without_training_data(spark):
    filters = train_language_filters(make_documents_df(spark, []))
    assert collect_sorted(
        identify_languages(make_documents_df(spark, LABELLED_EXAMPLES[:1]), filters),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(make_documents_df(spark, []), filters).isEmpty()
