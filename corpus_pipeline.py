"""Filter, deduplicate, redact, balance and tokenize a corpus of raw documents.

Every stage processes full texts, preserves extra columns and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.functions.common import with_computed_once
from partdemand.llm import (
    jaccard_join,
    mixing,
    pii,
    quality_classifier,
    sentence_pieces,
    topics,
)
from partdemand.llm.frames import pack_columns, stage, unpack_columns
from partdemand.llm.queries import PIECE_MODEL, read_table, tokenizer_path
from partdemand.session import get_session
from partdemand.sources.scratch import scratch_scope


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic or low-quality documents using a classifier trained on the labelled `docs`.

    Null and blank texts are also dropped. If no document has a usable label, all rows are kept.
    """
    ratings = quality_classifier.ratings_from_labels(
        read_table(spark, sf_dir, "labels")
    )
    model = quality_classifier.train_quality_classifier(docs, ratings)
    return unpack_columns(
        quality_classifier.grade_documents(
            _select_visible_columns(docs, "text"), model
        ).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Duplicate rows are reduced to one, null ids sort last, and all texts without words are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it, updating `n_chars` for changed texts.

    No rows are dropped. Null texts and texts without PII are unchanged.
    """
    sanitized = pii.sanitize(_select_visible_columns(docs, "text"))
    updates = {"text": F.col("sanitized_text")}
    if "n_chars" in docs.columns:
        sanitized_length = F.when(F.size("spans") > 0, F.length("sanitized_text"))
        updates["n_chars"] = sanitized_length.otherwise(F.col("row.n_chars"))
    return unpack_columns(sanitized, updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance token counts across sources, languages and topics.

    A null source or language forms its own group. A text without letters or digits has no tokens
    and is never sampled.
    """
    docs_with_terms = topics.with_terms(
        _select_visible_columns(docs, "doc_id", "text", "source", "lang")
    ).drop("text")
    features = stage(docs_with_terms.drop("row"), "terms")
    model = topics.fit_topic_model(features)
    mixture = mixing.calibrate(topics.with_topics(features, model))
    sampled = mixing.sample(topics.with_topics(docs_with_terms, model), mixture)
    # With a plain filter, predicate pushdown would duplicate the text-processing expressions.
    return unpack_columns(
        with_computed_once(sampled, "sampled", "sampled").filter("sampled")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding `ids` and `n_tokens` and replacing `text` with the decoded ids.

    Null text is treated as empty. Existing `ids`, `n_tokens` and `decoded` columns are replaced.
    """
    encoded = sentence_pieces.encode(docs, tokenizer_path(PIECE_MODEL), round_trip=True)
    with_token_counts = encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))
    return with_token_counts.withColumnRenamed("decoded", "text")


STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _select_visible_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only `columns` to an operator, packing the rest so it cannot overwrite them."""
    return pack_columns(docs, **{name: F.col(name) for name in columns})


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder of `documents` and `labels`"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded corpus"
    )
    args = parser.parse_args()
    spark = get_session("corpus-pipeline")
    with scratch_scope(spark):
        run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
