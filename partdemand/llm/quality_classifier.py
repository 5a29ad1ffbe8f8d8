"""Grade documents with ordinal regression on hashed text features and select by tail probability."""

import string
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    list_array,
    list_sizes,
    sizes_to_offsets,
    map_to_struct,
    release_memory,
    sorted_distinct,
)
from partdemand.llm.frames import fields, pack_columns, valid_text, unpack_columns
from partdemand.llm.ordinal import OrdinalModel, fit_ordinal
from partdemand.llm.words import (
    Words,
    combine,
    group_equal_values,
    reduce_windows,
    hash_strings,
)
from partdemand.operators.joins import lookup

TOXIC, POOR, CLEAN = range(3)
N_FEATURES = 1 << 22

_STEM_LENGTH = 4
# Each style emits one feature per threshold exceeded by the fraction of words in that style.
_STYLE_BIN_EDGES = np.array([0.1, 0.25, 0.4, 0.6, 0.8])
# Fractions are noisy below this length, so style features are also crossed with a short-text flag.
_SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a uniform sample of distinct, untruncated rated texts.

    The sample is capped at `max_texts` texts or `max_bytes` bytes, whichever is reached first.
    """

    n_grades: int = 3
    max_texts: int = 20_000
    max_bytes: int = 32 << 20
    penalty: float = 1.0


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the `toxic` and `quality` flags to an ordinal `grade`, or null if inconclusive."""
    grade = (
        F.when(F.col("toxic") > 0, TOXIC)
        .when(F.col("quality") <= 0, POOR)
        .when((F.col("quality") > 0) & (F.col("toxic") <= 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def train_quality_classifier(
    documents: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel | None:
    """Fit a model to `ratings` (doc_id, zero-based grade), or return None if no text is rated.

    Null grades, out-of-range grades and ratings of unknown documents are ignored. Texts with
    multiple ratings are deduplicated, keeping the lowest grade.
    """
    doc_grades = ratings.filter(F.col("grade").between(0, config.n_grades - 1))
    doc_grades = doc_grades.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    texts = documents.select("doc_id", valid_text().alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    text_sizes = texts.selectExpr("doc_id", "text_hash", "octet_length(text) AS size")
    sampled_rows = (
        lookup(
            text_sizes.filter(F.col("size").between(1, config.max_bytes)),
            doc_grades,
            "doc_id",
        )
        .groupBy("text_hash", "size")
        .agg(F.min("grade").cast("int").alias("grade"))
        .orderBy("text_hash")
        .take(config.max_texts)
    )
    cumulative_bytes = accumulate(row.size for row in sampled_rows)
    sampled_rows = [
        row
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= config.max_bytes
    ]
    if not sampled_rows:
        return None

    def featurize(batch: pa.RecordBatch) -> Columns:
        row_indices, features = extract_hashed_features(batch["text"])
        return {
            "ids": list_array(
                sizes_to_offsets(np.bincount(row_indices, None, len(batch))), features
            )
        }

    sample_labels = pa.table(
        {name: [row[name] for row in sampled_rows] for name in ("text_hash", "grade")}
    )
    sample = (
        texts.join(
            F.broadcast(documents.sparkSession.createDataFrame(sample_labels)),
            "text_hash",
        )
        .dropDuplicates(["text_hash"])
        .withColumn(
            "features",
            map_to_struct(lambda: featurize, "ids array<int>", text=F.col("text")),
        )
        .select("text_hash", "grade", "features.ids")
        .toArrow()
        .sort_by("text_hash")
    )
    features = sample["ids"].combine_chunks()
    grades = sample["grade"].to_numpy()
    del sample
    release_memory()
    row_indices = np.repeat(
        np.arange(len(features), dtype=np.int32), list_sizes(features)
    )
    feature_ids = features.flatten().to_numpy()
    return fit_ordinal(
        row_indices, feature_ids, grades, config.n_grades, N_FEATURES, config.penalty
    )


def grade_documents(
    documents: DataFrame,
    model: OrdinalModel | None,
    min_grade: int = CLEAN,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept` columns.

    `kept` is true if that probability is at least `min_probability`. Null or blank text gets the
    lowest grade with probability 1. If `model` is None, scores are null and every row is kept.
    Rows are graded independently, and existing columns with these names are overwritten. Long
    texts are not truncated, and empty input produces empty output.
    """
    output_cols = ("expected_grade", "tail_probability", "kept")
    if model is None:
        null_score = F.lit(None).cast("double")
        return documents.withColumns(
            dict(zip(output_cols, (null_score, null_score, F.lit(True))))
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def grade_batch(batch: pa.RecordBatch) -> Columns:
        row_indices, features = extract_hashed_features(batch["text"])
        tail_probs = OrdinalModel(*broadcast_model.value).tail_probabilities(
            row_indices, features, len(batch)
        )
        tail_probs[np.bincount(row_indices, None, len(batch)) == 0, 1:] = 0
        scores = tail_probs[:, min_grade]
        return dict(
            zip(
                output_cols,
                (tail_probs[:, 1:].sum(axis=1), scores, scores >= min_probability),
            )
        )

    schema = "expected_grade double, tail_probability double, kept boolean"
    graded = pack_columns(
        documents, result=map_to_struct(lambda: grade_batch, schema, text=valid_text())
    )
    return unpack_columns(graded, fields("result", *output_cols))


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature id) pairs as two parallel arrays.

    Features cover each text's words, stems, repeated stems and style.
    """
    words = Words.of(texts)
    row_indices = words.owners
    terms = pc.utf8_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    word_keys = sorted_distinct(row_indices << 32 | words.ids)
    word_rows = word_keys >> 32
    word_ids = word_keys & 0xFFFFFFFF

    stem_hashes = hash_strings(pc.utf8_slice_codeunits(terms, 0, _STEM_LENGTH))
    stem_keys = np.sort(
        row_indices << 32 | (stem_hashes >> 32).astype(np.int64)[words.ids]
    )
    repeated_stem_keys = stem_keys[1:][stem_keys[1:] == stem_keys[:-1]]
    pairs = [
        (word_rows, hash_strings(terms)[word_ids]),
        (word_rows, combine(stem_hashes, 0)[word_ids]),
        (repeated_stem_keys >> 32, combine(repeated_stem_keys & 0xFFFFFFFF, 1)),
    ]
    for style_id, counts in enumerate(
        _count_style_features(words, row_indices, terms), start=2
    ):
        style_rows, bins = np.nonzero(
            counts[:, None] > words.counts[:, None] * _STYLE_BIN_EDGES
        )
        style_hashes = combine(bins, style_id)
        pairs += [
            (style_rows, style_hashes),
            (
                style_rows,
                combine(style_hashes, words.counts[style_rows] < _SHORT_TEXT_WORDS),
            ),
        ]
    keys = [
        rows << 32 | (hashes % N_FEATURES).astype(np.int64) for rows, hashes in pairs
    ]
    keys = sorted_distinct(np.concatenate(keys))
    return keys >> 32, keys.astype(np.int32)


def _count_style_features(
    words: Words, row_indices: np.ndarray, terms: pa.Array
) -> list[np.ndarray]:
    """Count the words of each style per text.

    The styles are uppercase, punctuation-only, padded with punctuation, long, and starting a
    repeated trigram.
    """
    term_lengths = pc.utf8_length(terms).to_numpy()
    punctuation_counts = pc.utf8_length(words.vocabulary).to_numpy() - term_lengths
    style_masks = (
        pc.utf8_is_upper(words.vocabulary),
        term_lengths == 0,
        punctuation_counts > 1,
        term_lengths > 12,
    )
    starts = words.window_starts(3)
    _, trigram_counts = group_equal_values(
        combine(reduce_windows(words.ids, 3)[starts], row_indices[starts])
    )
    repeat_counts = [
        np.bincount(
            row_indices[starts[trigram_counts >= min_count]], None, len(words.counts)
        )
        for min_count in (2, 4)
    ]
    return [*map(words.vocabulary_totals, style_masks), *repeat_counts]
