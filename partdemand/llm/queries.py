"""Queries taking (spark, data_dir) that run each operator on a full table with production settings."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.llm import (
    graph_search,
    identifiers,
    jaccard_join,
    mixing,
    nn_descent,
    pii,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    substring_dedup,
    token_counts,
    topics,
    warc,
)
from partdemand.llm.frames import stage
from partdemand.sources.scratch import new_scratch_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
QUERY_EVERY = 100
# WARC records require a date, but the pages table has no capture timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes rules calibrated per language."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.apply_quality_rules(documents, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "false_rejection_bound",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        documents, tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to the shared scratch directory and read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = warc.write_warc(
        pages, new_scratch_path(spark, "warc"), UNKNOWN_CAPTURE_TIME
    )
    return warc.read_warc(archives, with_content=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans, returning word counts and a digest of each remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_substrings(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity on five-word shingles."""
    return jaccard_join.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling probabilities and outcomes balancing source, language and topic.

    `share_error` is the maximum deviation of any value's expected token share from its target.
    """
    doc_terms = topics.with_terms(read_table(spark, data_dir, "documents"))
    doc_terms = stage(
        doc_terms.select("doc_id", "source", "lang", "n_tokens", "terms"), "terms"
    )
    doc_topics = topics.with_topics(doc_terms, topics.fit_topic_model(doc_terms))
    doc_topics = stage(
        doc_topics.select("doc_id", *mixing.BALANCED, "n_tokens"), "topics"
    )
    mixture = mixing.calibrate(doc_topics)
    return mixing.sample(doc_topics, mixture).withColumn(
        "share_error", F.lit(mixture.error)
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, from toxic (0) to clean (2), and its `kept` flag."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    ratings = quality_classifier.ratings_from_labels(labels)
    model = quality_classifier.train_quality_classifier(documents, ratings)
    graded = quality_classifier.grade_documents(
        documents.select("doc_id", "text"), model
    )
    return graded.drop("text")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 10 nearest neighbours of each row whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return graph_search.search(nn_descent.build_index(embeddings), query_vectors)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode(
        documents, tokenizer_path(PIECE_MODEL), round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts and the spans of identifiers and terms that disclose them."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pii.sanitize(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*identifiers.KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )
