"""Tests that each corpus pipeline stage drops the cases injected for it and preserves clean documents."""

import pytest

import corpus_pipeline
from orderflow.llm.frames import store
from orderflow.llm.jobs import read_table
from tests.support import data_dir, frame, collect_sorted


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input documents (synthetic cases start at id 10,000), followed by each stage's output."""
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    clean_df = docs.join(labels, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND lang = 'en' AND n_chars > 3000"
    )
    text = clean_df.orderBy("doc_id").first().text
    words = text.split()
    injected_texts = {
        10_000: None,
        10_001: "",
        10_002: text.upper().replace(" ", "!! "),
        10_003: f"{text} You stupid, worthless idiot.",
        10_004: text,
        # The same words with different line breaks: passes line deduplication but has the same SimHash.
        10_005: "\n".join(
            " ".join(words[start : start + 9]) for start in range(0, len(words), 9)
        ).replace(" ", "  "),
    }
    rows = [
        (doc_id, doc_text, None, None, len(doc_text or ""))
        for doc_id, doc_text in injected_texts.items()
    ]
    docs = docs.union(frame(spark, docs.schema.toDDL(), rows)).union(
        docs.filter("doc_id = 4")
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels.write.parquet(f"{input_dir}/labels.parquet")
    results = [read_table(spark, input_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], input_dir), name))
    return results


def test_drops_each_injected_case_at_expected_stage(stages):
    remaining_ids = [
        [doc_id for (doc_id,) in collect_sorted(df.filter("doc_id >= 10000"), "doc_id")]
        for df in stages[1:4]
    ]
    assert remaining_ids == [[10_004, 10_005], [10_005], []]


def test_all_stages_except_last_preserve_document_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])
    assert stages[2].filter("n_chars != length(text)").isEmpty()


def test_clean_documents_pass_filter_and_lines_are_deduplicated(spark, stages):
    clean_df = read_table(spark, data_dir("sf0.01"), "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    assert (
        clean_df.join(stages[1], "doc_id", "left_anti").count()
        <= 0.01 * clean_df.count()
    )
    lines_df = (
        stages[2]
        .selectExpr("explode(split(text, '\n')) AS line")
        .filter("trim(line) != ''")
    )
    assert lines_df.count() == lines_df.distinct().count()


def test_mixing_resamples_documents_and_all_mixed_rows_are_packed(stages):
    *_, deduplicated_df, mixed_df, packed_df = stages
    assert mixed_df.select("doc_id").distinct().count() < min(
        mixed_df.count(), deduplicated_df.count()
    )
    assert collect_sorted(
        packed_df.filter("token_start = 0"), "doc_id"
    ) == collect_sorted(mixed_df, "doc_id")
    assert packed_df.select("bin_id", "doc_id").distinct().count() == packed_df.count()


def test_empty_input_returns_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, data_dir("sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
