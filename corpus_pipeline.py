"""Pipeline that filters, deduplicates, resamples and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the
full output of the previous stage. Every stage except the last returns the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import jobs
from orderflow.llm.frames import store
from orderflow.llm.line_dedup import dedup_lines
from orderflow.llm.mixing import apply_mixture
from orderflow.llm.quality import select_documents
from orderflow.llm.simhash import drop_near_duplicates


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on ``labels`` rates as more likely clean than junk or toxic.

    Null and empty texts are dropped, and duplicate rows get the same prediction. If there are no usable
    labels, all documents are kept.
    """
    model = jobs.build_quality_model(
        jobs.read_table(spark, sf_dir, "documents"),
        jobs.read_table(spark, sf_dir, "labels"),
    )
    return select_documents(docs, model, jobs.CLEAN)


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Duplicate rows and documents with no remaining lines are dropped. Null and empty texts pass through unchanged.
    """
    deduped_df = dedup_lines(docs).filter("n_removed = 0 OR n_removed < n_lines")
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduped_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster.

    Duplicate rows belong to the same cluster. All null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def resample_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target token share of each language and source.

    Null and empty texts count as zero tokens and are sampled like any other document. Duplicate rows get
    the same sampling decision.
    """
    return apply_mixture(docs, jobs.build_training_mixture(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence.

    Copies of a document go to different sequences. Null and empty texts are returned with no sequence assigned.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_duplicate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", resample_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory.

    Empty input produces empty output.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
