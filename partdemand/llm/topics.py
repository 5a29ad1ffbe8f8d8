"""Learn topics from word co-occurrence without running Python on the executors.

Implements correspondence analysis by reciprocal averaging (Hill, 1973). A document's position is
the mean of its terms' positions, and a term's position is the mean of its documents' positions. A
few iterations align the axes with the strongest differences in vocabulary. Documents are centred
per language; otherwise the topics would just reproduce the languages. Each axis defines two topics,
one for each direction.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.llm.frames import pack_columns, stage, valid_text, unpack_columns
from partdemand.operators.joins import lookup
from partdemand.sources.scratch import drop_materialized

# Number of feature hashing buckets, which bounds the model size regardless of the corpus.
N_TERMS = 1 << 13
NO_TOPIC = "none"

# Positions are quantized to _STEPS levels on each side of zero. The sum over a document's terms then
# fits in 21 bits, so three axes can be packed into one long and summed with a single addition.
_STEPS, _AXIS_BITS, _AXES_PER_LONG = 127, 21, 3


@dataclass(frozen=True)
class TopicModel:
    """Fitted term `positions` (one row per axis) and the centroid (`centre`) of each `language`."""

    positions: np.ndarray
    centres: DataFrame


def with_terms(documents: DataFrame) -> DataFrame:
    """Add or overwrite `terms` (distinct hashed tokens) and `n_tokens` (alphanumeric token count).

    Long texts are not truncated. Null text has no terms and zero tokens.
    """
    words = F.regexp_extract_all(F.lower(valid_text()), F.lit(r"[\p{L}\p{N}]+"), 0)
    terms = F.array_distinct(
        F.transform("words", lambda word: F.pmod(F.hash(word), N_TERMS))
    )
    term_columns = {"terms": terms, "n_tokens": F.size("words").cast("bigint")}
    return unpack_columns(pack_columns(documents, words=words), term_columns)


def fit_topic_model(
    documents: DataFrame, n_axes: int = 3, n_iterations: int = 4
) -> TopicModel:
    """Fit `2 * n_axes` topics on all rows of a materialized DataFrame with `lang` and `terms`.

    Null is treated as a separate language, and duplicate rows are each counted.
    """
    positions = np.random.default_rng(0).normal(size=(n_axes, N_TERMS))
    axes = range(n_axes)
    for remaining_iterations in reversed(range(n_iterations)):
        totals = stage(_aggregate_term_totals(documents, positions), "term-totals")
        positions = _update_term_positions(totals, n_axes)
        if remaining_iterations:
            drop_materialized(totals)

    projected_df = totals.select("language", "texts", F.array("term").alias("terms"))
    projected_df = projected_df.withColumn("place", _place(positions))
    centroid = F.array(*(F.expr(f"sum(texts * place[{a}]) / sum(texts)") for a in axes))
    centroids = projected_df.groupBy("language").agg(centroid.alias("centre"))
    return TopicModel(positions, stage(centroids, "language-centres"))


def with_topics(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Add or overwrite `topic`, a label made of an axis number and a sign, such as '2-'.

    Selects the axis with the largest absolute offset from the language centroid, breaking ties by
    the lowest axis. Documents with no terms or an unseen language get `NO_TOPIC`. All rows are
    preserved, and empty input returns an empty DataFrame.
    """
    packed_df = pack_columns(documents, language=_language_hash(), terms=F.col("terms"))
    offsets = F.zip_with(
        _place(model.positions),
        "centre",
        lambda position, centroid: position - centroid,
    )

    def topic_sort_key(offset: Column, axis: Column) -> Column:
        label = F.concat(
            (axis + 1).cast("string"), F.when(offset < 0, "-").otherwise("+")
        )
        return F.when(
            F.isnotnull(offset), F.struct(-F.abs(offset), axis, label.alias("name"))
        )

    topic = F.coalesce(
        F.array_min(F.transform(offsets, topic_sort_key))["name"], F.lit(NO_TOPIC)
    )
    return unpack_columns(
        lookup(packed_df, model.centres, "language", "left"), {"topic": topic}
    )


def _language_hash() -> Column:
    """Hash `lang` into a null-safe join key that is also fast to group by."""
    return F.xxhash64(F.col("lang").cast("string"))


def _place(positions: np.ndarray) -> Column:
    """Return the mean position of a row's `terms` per axis, with nulls if it has no terms."""
    scale = float(np.abs(positions).max()) / _STEPS
    quantized = np.rint(positions / scale).astype(np.int64) + _STEPS
    shifts = np.arange(len(quantized)) % _AXES_PER_LONG * _AXIS_BITS
    packed = np.add.reduceat(quantized << shifts[:, None], np.flatnonzero(shifts == 0))
    lookup_table = F.from_json(
        F.lit(json.dumps(packed.tolist())), "array<array<bigint>>"
    )

    def sum_positions(packed_positions: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            "terms", zero, lambda acc, term: acc + F.get(packed_positions, term)
        )

    def unpack_means(packed_sum: Column) -> Column:
        sums = (
            F.shiftright(packed_sum, n * _AXIS_BITS) % 2**_AXIS_BITS
            for n in range(_AXES_PER_LONG)
        )
        return F.array(
            *(
                (F.try_divide(axis_sum, F.size("terms")) - _STEPS) * scale
                for axis_sum in sums
            )
        )

    return F.slice(
        F.flatten(F.transform(F.transform(lookup_table, sum_positions), unpack_means)),
        1,
        len(quantized),
    )


def _aggregate_term_totals(documents: DataFrame, positions: np.ndarray) -> DataFrame:
    """Count documents (`texts`) and sum their positions for each language and term."""
    axes = range(len(positions))
    projected_df = documents.select(
        _language_hash().alias("language"), "terms", _place(positions).alias("at")
    )
    return (
        projected_df.selectExpr(
            "language", "terms", *(f"at[{a}] AS at_{a}" for a in axes)
        )
        .withColumn("term", F.explode("terms"))
        .groupBy("language", "term")
        .agg(
            F.count("*").alias("texts"),
            *(F.expr(f"sum(at_{a}) AS total_{a}") for a in axes),
        )
    )


def _update_term_positions(totals: DataFrame, n_axes: int) -> np.ndarray:
    """Set each term's position to the mean of its documents, then orthogonalize and rescale axes.

    Each term is smoothed towards the centroid with a pseudocount equal to the mean document
    frequency, so that a few documents with rare words cannot dominate an axis.
    """
    total_cols = [f"total_{axis}" for axis in range(n_axes)]
    by_language = Window.partitionBy("language")
    share = F.col("texts") / F.sum("texts").over(by_language)
    centred_df = totals.withColumns(
        {c: F.col(c) - share * F.sum(c).over(by_language) for c in total_cols}
    )
    sums = np.zeros((N_TERMS, 1 + n_axes))
    for term, *values in centred_df.groupBy("term").sum("texts", *total_cols).collect():
        sums[term] = values

    weights = sums[:, :1] + max(sums[:, 0].mean(), 1.0)
    axes = np.linalg.qr(sums[:, 1:] / np.sqrt(weights)).Q
    return (axes * np.sqrt(weights.sum() / weights)).T
