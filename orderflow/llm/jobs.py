"""Ready-made corpus jobs of the form ``job(spark, data_dir) -> DataFrame``, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.domains import train_domain_classifier
from orderflow.llm.language import identify_languages, train_language_filters
from orderflow.llm.line_dedup import dedup_lines
from orderflow.llm.mixing import Mixture, fit_mixture, compute_tempered_source_weights
from orderflow.llm.neighbours import find_nearest_neighbours
from orderflow.llm.packing import pack
from orderflow.llm.quality import QualityModel, grade_documents, train_quality_model
from orderflow.llm.secret_scan import DETECTORS, scan_secrets
from orderflow.llm.simhash import (
    assign_near_duplicate_clusters,
    find_near_duplicate_groups,
)
from orderflow.llm.tokens import token_count
from orderflow.llm.url_rules import ALLOW, BLOCK, apply_url_rules

# Quality grades for labelled documents.
JUNK, TOXIC, CLEAN = range(3)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Target fraction of the mixture's tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and classify them as live or copied examples based on where else they occur.

    Each document is treated as a repository and its source as the owner. ``spans`` lists every match as
    ``kind:start:end``, plus its secret's span labelled with the verdict; ``base_sha256`` hashes only the matches.
    """
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(spans_sql: str) -> Column:
        return F.expr(
            f"array_join(transform({spans_sql}, span -> concat_ws(':', span.name, span.start, span.end)), ',')"
        )

    matches_sql = "transform(findings, f -> struct(f.start AS start, f.detector AS place, f.kind AS name, f.end AS end))"
    secrets_sql = f"""transform(findings, f ->
        struct(f.secret_start AS start, {len(DETECTORS)} AS place, f.verdict AS name, f.end AS end))"""
    # Two detectors can find the same secret. Sorting makes these duplicates adjacent.
    sorted_spans = F.expr(
        f"explode(array(sort_array(concat({matches_sql}, {secrets_sql}))))"
    )
    return scanned_df.withColumn("all", sorted_spans).select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in DETECTORS),
        F.sha2(format_spans(matches_sql), 256).alias("base_sha256"),
        format_spans(
            "filter(`all`, (span, place) -> NOT span <=> get(`all`, place - 1))"
        ).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 80% of them and holding out the rest for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    filters = train_language_filters(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def build_quality_model(docs_df: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Train a three-grade model from the ``quality`` and ``toxic`` flags. Junk takes precedence over toxic."""
    toxicity_grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return train_quality_model(
        docs_df, labels_df.select("doc_id", grade.alias("grade"))
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document on the scale junk (0), toxic (1), clean (2), and flag those that are likely clean."""
    docs_df = read_table(spark, data_dir, "documents")
    graded_df = grade_documents(
        docs_df,
        build_quality_model(docs_df, read_table(spark, data_dir, "labels")),
        CLEAN,
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "keep")


def deduplicate_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select("row.doc_id", "text", "n_lines", "n_removed")


def compute_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the most specific rule for its host and path; unmatched pages are allowed."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's SimHash fingerprint and near-duplicate group id."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, searching the full table."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, k=5
    )


def build_training_mixture(docs_df: DataFrame) -> Mixture:
    """Fit sampling rates that match the predicted languages to their target weights and balance the sources."""
    classifier = train_domain_classifier(
        docs_df.select("doc_id", "text", F.col("lang").alias("domain"))
    )
    return fit_mixture(
        docs_df, classifier, LANGUAGE_WEIGHTS, compute_tempered_source_weights(docs_df)
    )


def compute_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate for training so that languages and sources reach their target weights."""
    top_domain_sql = "array_max(transform(map_entries(posteriors), e -> struct(e.value AS posterior, e.key AS domain)))"
    rates_df = build_training_mixture(read_table(spark, data_dir, "documents")).rates
    return rates_df.selectExpr(
        "doc.doc_id",
        "source",
        "n_tokens",
        f"inline(array({top_domain_sql}))",
        "rate",
        "copies",
    )


def pack_documents(docs_df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents by BPE token count, clustering identical texts. Assumes near duplicates are already removed."""
    n_tokens = token_count("text", vocabulary).alias("n_tokens")
    cluster = F.xxhash64("text").alias("cluster")
    return pack(docs_df.select("doc_id", "source", n_tokens, cluster))


def build_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, with no source or near-duplicate cluster repeated in a sequence."""
    docs_df = read_table(spark, data_dir, "documents")
    return pack(
        assign_near_duplicate_clusters(
            docs_df, "doc_id", "source", token_count("text").alias("n_tokens")
        )
    )
