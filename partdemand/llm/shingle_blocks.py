"""Build shingle sets and assign them to blocks so that every similar pair shares a block.

Implements prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) with the extended prefixes of Wang,
Li and Feng (2012): similar sets share several of their rarest shingles. A shingle's blocking key is
the id of the first set containing it, so the shingles of two near-duplicates map to a single block.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    map_slices,
    sizes_to_offsets,
    sorted_distinct,
)
from partdemand.llm.frames import stage
from partdemand.llm.words import Words, combine, group_equal_values, reduce_windows

# Number of most frequent shingles placed last in the global order. Any order yields the same pairs.
_MAX_RANKED_SHINGLES = 1 << 18
# A set may skip one in this many of the shingles it must share with a matching set.
_SLACK_DIVISOR = 48


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in words and the minimum Jaccard similarity for two texts to match."""

    shingle_words: int = 5
    min_percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent lies between 1 and 100."
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than the shingle width yields one shingle, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = words.hashes()
        shingles = reduce_windows(hashes, width)
        return [
            (
                sorted_distinct(shingles[start : end - width + 1])
                if end - start >= width
                else reduce_windows(
                    combine(hashes[start:end], end - start), end - start
                )
            )
            for start, end in pairwise(words.offsets.tolist())
        ]

    def flat_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle sets and the row index of each shingle's text."""
        sets = self.sets(texts)
        return np.concatenate(sets), np.repeat(
            np.arange(len(sets)), list(map(len, sets))
        )


def assign_sets_to_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the block assignments (block, set_id, size) for `sets` (set_id, size, text)."""
    texts = sets.select("set_id", "text")
    frequent = sets.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(texts, similarity)
    )
    prefixes = map_slices(
        texts,
        lambda: partial(
            _extract_prefixes, similarity=similarity, frequent=frequent.value
        ),
        "shingle bigint, set_id bigint, block bigint",
    )
    shingle_window = Window.partitionBy("shingle")
    min_set_id = F.when(
        F.count("*").over(shingle_window) > 1, F.min("set_id").over(shingle_window)
    )
    candidate_blocks = (
        prefixes.withColumn("block", F.coalesce("block", min_set_id))
        .filter("block IS NOT NULL")
        .groupBy("set_id", "block")
        .count()
        .join(sets.select("set_id", "size"), "set_id")
    )
    # The prefix overlap of similar sets exceeds their combined slack, so each set can safely
    # prune blocks that it is linked to by only a few incidental shingles.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("set_id").orderBy("count", "block")
    )
    return (
        candidate_blocks.withColumn("overlooked", cumulative_count)
        .filter(
            F.col("overlooked") * 100 * _SLACK_DIVISOR
            > F.col("size") * similarity.min_percent
        )
        .select("block", "set_id", "size")
    )


def _find_frequent_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, ...]:
    """Return the shingles most often repeated within slices, sorted, with ranks and blocks."""

    def count_repeated_shingles(batch: pa.RecordBatch) -> Columns:
        shingles, row_indices = similarity.flat_sets(batch["text"])
        first_indices, occurrences = group_equal_values(shingles)
        indices = sorted_distinct(first_indices[occurrences > 1])
        set_ids = batch["set_id"].to_numpy()[row_indices[indices]]
        return {
            "shingle": shingles[indices].view(np.int64),
            "count": occurrences[indices],
            "set_id": set_ids,
        }

    counts = map_slices(
        texts,
        lambda: count_repeated_shingles,
        "shingle bigint, count bigint, set_id bigint",
    )
    counts = counts.groupBy("shingle").agg(F.sum("count"), F.min("set_id"))
    counts = stage(counts.toDF("shingle", "count", "block"), "shingle-counts")
    # A limit merges every partition's top rows in one task, so first drop counts too low to qualify.
    freq_bucket = F.floor(4 * F.log2("count"))
    min_bucket = 0
    remaining = _MAX_RANKED_SHINGLES
    for min_bucket, bucket_size in sorted(
        counts.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - bucket_size) <= 0:
            break
    top_shingles = (
        counts.filter(freq_bucket >= min_bucket)
        .orderBy(F.desc("count"), "shingle")
        .limit(_MAX_RANKED_SHINGLES)
    )
    top_shingles = top_shingles.toArrow().sort_by(
        [("count", "ascending"), ("shingle", "ascending")]
    )
    shingles = top_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], order + 1, top_shingles["block"].to_numpy()[order]


def _extract_prefixes(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    frequent: tuple[np.ndarray, ...],
) -> Columns:
    """Return each set's rarest shingles.

    Frequent shingles have a precomputed block and are salted to spread them across tasks.
    """
    shingles, row_indices = similarity.flat_sets(batch["text"])
    frequent_shingles, frequent_ranks, blocks = (
        np.append(column, column.dtype.type(0)) for column in frequent
    )
    lookup_indices = np.searchsorted(frequent_shingles[:-1], shingles)
    ranks = np.where(
        frequent_shingles[lookup_indices] == shingles, frequent_ranks[lookup_indices], 0
    )

    sizes = np.bincount(row_indices, minlength=len(batch))
    max_unmatched = sizes * (100 - similarity.min_percent) // 100
    set_slack = sizes * similarity.min_percent // (100 * _SLACK_DIVISOR)
    candidate_slack = sizes // _SLACK_DIVISOR
    prefix_ends = (
        sizes_to_offsets(sizes)[:-1] + max_unmatched + set_slack + candidate_slack
    )
    prefix_indices = np.argsort(row_indices << 32 | ranks, kind="stable")[
        np.arange(len(row_indices)) <= prefix_ends[row_indices]
    ]

    set_ids = batch["set_id"].to_numpy()[row_indices[prefix_indices]]
    is_rare = ranks[prefix_indices] == 0
    return {
        "shingle": np.where(
            is_rare,
            shingles[prefix_indices],
            combine(shingles[prefix_indices], set_ids),
        ).view(np.int64),
        "set_id": set_ids,
        "block": pa.array(blocks[lookup_indices[prefix_indices]], mask=is_rare),
    }
