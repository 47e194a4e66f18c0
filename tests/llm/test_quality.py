"""Tests for the ordinal quality classifier: held-out accuracy and parameter recovery on synthetic data."""

import numpy as np
import pytest

from orderflow.llm import jobs
from orderflow.llm.ordinal import fit_cumulative_link
from orderflow.llm.quality import grade_documents, select_documents, train_quality_model
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import data_dir, frame, collect_sorted

RATING_SCHEMA = "doc_id bigint, grade double"


def make_text_for_grade(seed: int, grade: float) -> str:
    return {
        1: generate_text(seed).replace(" ", "!! "),
        2.5: f"{generate_text(seed)} nincompoop",
        5: generate_text(seed),
    }[grade]


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 2]
    features = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        *np.nonzero(features), features.ravel(), grades, penalty=0.1, noise=1e-9
    )
    assert fitted[0] == pytest.approx(weights, abs=0.07)
    assert fitted[1] == pytest.approx(thresholds, abs=0.07)


def test_keeps_clean_and_drops_junk_and_toxic_held_out_documents(spark):
    docs, labels = (
        jobs.read_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = jobs.build_quality_model(docs, labels.filter("doc_id % 4 != 0"))
    graded_df = grade_documents(
        docs.join(labels.filter("doc_id % 4 = 0"), "doc_id"), model, jobs.CLEAN
    )
    predictions_df = graded_df.selectExpr(
        "quality * (2 - toxic) AS grade", "int(keep) AS kept", "expected_grade"
    )
    junk, toxic, clean = collect_sorted(
        predictions_df.groupBy("grade").avg("kept", "expected_grade")
    )
    assert clean[1] >= 0.98
    assert toxic[1] <= 0.15
    assert junk[1] <= 0.03
    assert [junk[2], toxic[2], clean[2]] == pytest.approx([0, 1, 2], abs=0.25)


def test_detects_toxic_word_with_unseen_suffix(spark):
    suffixes = ["", "s", "ery", "ish"]
    toxic_rows = [
        (seed, f"{generate_text(seed)} nincompoop{suffixes[seed % 4]}")
        for seed in range(50)
    ]
    clean_rows = [(seed, generate_text(seed)) for seed in range(50, 150)]
    ratings_df = frame(
        spark, RATING_SCHEMA, [(seed, float(seed >= 50)) for seed in range(150)]
    )
    model = train_quality_model(
        make_documents_df(spark, toxic_rows + clean_rows), ratings_df
    )
    docs = make_documents_df(
        spark,
        [(1, f"{generate_text(201)} Nincompooping"), (2, f"{generate_text(202)} nine")],
    )
    assert collect_sorted(grade_documents(docs, model, 1), "doc_id", "keep") == [
        (1, False),
        (2, True),
    ]


def test_handles_arbitrary_grade_scale_and_edge_case_rows(spark):
    ratings = [(seed, (1, 2.5, 5)[seed % 3]) for seed in range(150)]
    training_rows = [
        (seed, make_text_for_grade(seed, grade)) for seed, grade in ratings
    ]
    edge_case_ratings = [
        (0, 1),
        (None, 5),
        (1, None),
        (9001, 5),
        (9002, 5),
        (9006, 5),
        (777, 9),
    ]
    model = train_quality_model(
        make_documents_df(spark, training_rows + EDGE_CASE_ROWS),
        frame(spark, RATING_SCHEMA, ratings + edge_case_ratings),
        120,
    )
    assert list(model.grades) == [1, 2.5, 5]

    docs = make_documents_df(
        spark,
        [
            (1, make_text_for_grade(201, 1)),
            (2, make_text_for_grade(202, 2.5)),
            *EDGE_CASE_ROWS[:-1],
        ],
    )
    assert collect_sorted(
        grade_documents(docs, model, 2),
        "doc_id",
        "round(expected_grade * 2) / 2",
        "keep",
    ) == [
        (None, 5, True),
        (1, 1, False),
        (2, 2.5, True),
        *((doc_id, 1, False) for doc_id in (9001, 9002, 9003)),
        (9004, 5, True),
        *[(9006, 5, True)] * 3,
    ]
    selected_df = select_documents(docs, model, 5)
    assert selected_df.dtypes == docs.dtypes
    assert collect_sorted(selected_df, "doc_id", "keep") == [
        (doc_id, "extra") for doc_id in (None, 9004, 9006, 9006, 9006)
    ]
    assert select_documents(docs, model, 6).isEmpty()
    assert select_documents(make_documents_df(spark, []), model, 5).isEmpty()


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, 1, True)), ([(1, 3)], (3, 1, True)), ([(1, 0)], (0, 0, False))],
)
def test_fewer_than_two_grades_yields_constant_model(spark, ratings, expected):
    docs = make_documents_df(spark, [(1, generate_text(1))])
    graded_df = grade_documents(
        docs, train_quality_model(docs, frame(spark, RATING_SCHEMA, ratings)), 2
    )
    assert collect_sorted(graded_df, "expected_grade", "tail_probability", "keep") == [
        expected
    ]
