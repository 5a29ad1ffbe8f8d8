"""Deduplicate repeated substrings across a corpus using suffix automata.

The corpus is matched against itself. It is split into shards of bounded size, a suffix automaton is
built for each shard, and text is streamed through the automata to compute matching statistics.
Matching all text against all shards would be quadratic, so two hashing steps prune the work first:

1. Sampled anchors (winnowing; Schleimer, Wilkerson and Aiken, 2003) filter out text that cannot
   be duplicated. The remaining text forms the candidate passages.
2. Window fingerprints route each passage to the shards it must be matched against.

Only the automata decide what is removed, by comparing the actual words. Automata for the hottest
shards are broadcast, up to a size limit. Each of the others is built in the task its passages are
shuffled to, so the full set of passages never has to pass through a single machine.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partdemand.llm.batches import (
    Columns,
    map_slices,
    map_to_rows,
    map_to_struct,
    slice_batches,
    sorted_distinct,
    iter_tuples,
)
from partdemand.llm.frames import (
    fields,
    pack_columns,
    stage,
    valid_text,
    unpack_columns,
)
from partdemand.llm.suffix_automaton import SuffixAutomaton
from partdemand.llm.words import Words, combine, group_equal_values, reduce_windows
from partdemand.operators.joins import MAX_BROADCAST_KEYS, prefilter

# Together these limit the shard size. A shard's automaton uses about 300 bytes per word.
WINDOWS_PER_PASSAGE = 512
PASSAGES_PER_SHARD = 96

_SPAN_SCHEMA = "doc_id bigint, row_hash bigint, start int, end int"


def remove_repeated_substrings(
    documents: DataFrame, min_words: int = 35, max_broadcast_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once.

    Words are compared without normalization. Matches are computed on the original input, and all
    occurrences are removed, including repeats within a document. Each row is a separate document
    regardless of its `doc_id`, so duplicate rows match each other.

    Adds or overwrites `n_words`, `n_removed`, `removed_spans` (word offsets) and `kept_text` (the
    remaining words joined by single spaces). `max_broadcast_bytes` limits the total source text of
    the broadcast automata. Null text has no words, long texts are not truncated, and empty input
    returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    packed_df = pack_columns(
        documents,
        doc_id=F.col("doc_id").cast("bigint"),
        row_hash=F.xxhash64("doc_id", valid_text()),
    )
    texts = packed_df.select("doc_id", "row_hash", valid_text("row.text").alias("text"))
    passages = _find_candidate_passages(texts, min_words)
    routes = stage(_route_passages_to_shards(passages, min_words), "visits")

    join_key = F.struct("doc_id", "row_hash").alias("key")
    duplicate_spans = _find_duplicate_spans(
        passages, routes, min_words, max_broadcast_bytes
    )
    spans = stage(
        duplicate_spans.groupBy(join_key).agg(_collect_distinct_spans()), "spans"
    )
    if (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= MAX_BROADCAST_KEYS:
        spans = F.broadcast(spans)
    deduped = map_to_struct(
        lambda: _remove_spans,
        "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>,"
        " kept_text string",
        text=valid_text("row.text").cast("binary"),
        spans=F.col("spans"),
    )
    results = (
        packed_df.select("row", join_key)
        .join(spans, "key", "left")
        .select("row", deduped.alias("cut"))
    )
    return unpack_columns(
        results, fields("cut", "n_words", "n_removed", "removed_spans", "kept_text")
    )


def _find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return passages whose anchors occur more than once. Each window is in at most one passage."""
    anchors = map_slices(
        texts.select("row_hash", "text"),
        lambda: partial(_compute_minimizers, width=width),
        "anchor bigint, weight int, row_hash bigint, start int, end int",
    )
    candidate_spans = (
        anchors.withColumn("total", F.sum("weight").over(Window.partitionBy("anchor")))
        .filter("total > 1")
        .groupBy("row_hash")
        .agg(_collect_distinct_spans())
    )

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, row_hash, text, spans in iter_tuples(slice_batches(batches)):
            words = text.split()
            for span_start, span_end in merged(spans):
                for start in range(span_start, span_end, WINDOWS_PER_PASSAGE):
                    stop = min(start + WINDOWS_PER_PASSAGE, span_end) + width - 1
                    yield doc_id, row_hash, start, b" ".join(words[start:stop])

    candidate_spans = stage(candidate_spans, "suspects")
    (texts,) = prefilter([texts], candidate_spans, "row_hash")
    candidates = texts.join(candidate_spans, "row_hash")
    candidates = candidates.selectExpr(
        "doc_id", "row_hash", "binary(text) AS text", "spans"
    )
    passages = map_to_rows(
        candidates,
        extract_passages,
        "doc_id bigint, row_hash bigint, start int, text binary",
    )
    passages_with_id = passages.withColumn("passage", F.monotonically_increasing_id())
    return stage(passages_with_id.withColumn("home", _shard_id("passage")), "passages")


def _compute_minimizers(batch: pa.RecordBatch, width: int) -> Columns:
    """Compute each window's anchor: the minimum hash of its half-width n-grams.

    Identical windows therefore share an anchor. Returns one row for each run of consecutive windows
    that share the same occurrence of an anchor.
    """
    words = Words.of(batch["text"])
    ngram_size = (width + 1) // 2
    ngram_hashes = reduce_windows(words.hashes(), ngram_size)
    window_starts = words.window_starts(width)
    min_hashes = reduce_windows(ngram_hashes, width - ngram_size + 1, np.minimum)[
        window_starts
    ]
    row_indices = words.owners[window_starts]
    is_run_start = ngram_hashes[window_starts + width - ngram_size] == min_hashes
    is_run_start[1:] |= (min_hashes[1:] != min_hashes[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    is_run_start[:1] = True

    run_starts = np.flatnonzero(is_run_start)
    anchors = min_hashes[run_starts]
    row_indices = row_indices[run_starts]
    row_hashes = batch["row_hash"].to_numpy()[row_indices]
    starts = window_starts[run_starts] - words.offsets[row_indices]
    # Anchors that repeat within the slice are already known duplicates. Salt all but the first
    # occurrence so that a frequent anchor does not cause partition skew.
    first_idx, counts = group_equal_values(anchors)
    salted_anchors = np.where(
        first_idx == np.arange(len(first_idx)), anchors, combine(row_hashes, starts)
    )
    return {
        "anchor": salted_anchors.view(np.int64),
        "weight": counts,
        "row_hash": row_hashes,
        "start": starts,
        "end": starts + np.diff(run_starts, append=len(window_starts)),
    }


def _route_passages_to_shards(passages: DataFrame, width: int) -> DataFrame:
    """Map each `passage` to the other `shard`s to match it against, one per shared window."""
    fingerprints = map_slices(
        passages.selectExpr("passage", "string(text) AS text"),
        lambda: partial(_compute_window_fingerprints, width=width),
        "fingerprint bigint, passage bigint, witness bigint",
    )
    by_fingerprint = Window.partitionBy("fingerprint")
    min_id = F.min("passage").over(by_fingerprint)
    max_id = F.max("passage").over(by_fingerprint)
    match_id = F.coalesce(
        "witness", F.when(F.col("passage") == min_id, max_id).otherwise(min_id)
    )
    return (
        fingerprints.withColumn("witness", match_id)
        .filter(_shard_id("witness") != _shard_id("passage"))
        .select("passage", _shard_id("witness").alias("shard"))
        .distinct()
    )


def _compute_window_fingerprints(batch: pa.RecordBatch, width: int) -> Columns:
    """Return a slice's distinct window fingerprints, plus passage pairs that match within it.

    For each pair, `witness` is the ID of a passage containing another occurrence of the window.
    """
    words = Words.of(batch["text"])
    window_starts = words.window_starts(width)
    fingerprints = reduce_windows(words.hashes(), width)[window_starts]
    row_indices = words.owners[window_starts]
    match_idx, counts = group_equal_values(fingerprints)
    is_first = match_idx == np.arange(len(match_idx))
    match_idx[match_idx[~is_first]] = np.flatnonzero(~is_first)
    pairs = sorted_distinct(
        (row_indices * len(batch) + row_indices[match_idx])[counts > 1]
    )

    passage_ids = batch["passage"].to_numpy()
    source_ids, match_ids = (
        passage_ids[indices] for indices in np.divmod(pairs, len(batch))
    )
    keys = np.concatenate([fingerprints[is_first], combine(source_ids, match_ids)])
    return {
        "fingerprint": keys.view(np.int64),
        "passage": np.concatenate([passage_ids[row_indices[is_first]], source_ids]),
        "witness": pa.concat_arrays(
            [pa.nulls(is_first.sum(), pa.int64()), pa.array(match_ids)]
        ),
    }


def _find_duplicate_spans(
    passages: DataFrame, routes: DataFrame, min_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Find each passage's spans that are duplicated in its own shard or a shard it is routed to."""
    automata = _build_hot_shard_automata(passages, routes, max_broadcast_bytes)
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(automata)

    def match_passage(automaton: SuffixAutomaton, row: tuple) -> Iterator[tuple]:
        _, is_member, doc_id, row_hash, offset, text = row
        for start, end in automaton.matched_spans(text.split(), min_words, is_member):
            yield doc_id, row_hash, offset + start, offset + end

    def match_broadcast_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row in iter_tuples(slice_batches(batches)):
            yield from match_passage(
                SuffixAutomaton(*broadcast_automata.value[row[0]]), row
            )

    def match_shuffled_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, shard_rows in groupby(
            iter_tuples(slice_batches(batches)), key=itemgetter(0)
        ):
            buffered_rows = list(islice(shard_rows, PASSAGES_PER_SHARD))
            automaton = SuffixAutomaton.of(
                row[-1].split() for row in buffered_rows if row[1]
            )
            for row in chain(buffered_rows, shard_rows):
                yield from match_passage(automaton, row)

    shards_by_passage = routes.groupBy("passage").agg(
        F.collect_list("shard").alias("shards")
    )
    routed_df = (
        passages.join(shards_by_passage, "passage", "left")
        .selectExpr(
            "*", "explode(array_append(coalesce(shards, array()), home)) AS shard"
        )
        .selectExpr(
            "shard", "shard = home AS is_member", "doc_id", "row_hash", "start", "text"
        )
    )
    is_broadcast = F.col("shard").isin(list(automata))
    shuffled_df = routed_df.filter(~is_broadcast).repartition("shard")
    shuffled_df = shuffled_df.sortWithinPartitions("shard", F.desc("is_member"))
    return map_to_rows(shuffled_df, match_shuffled_shards, _SPAN_SCHEMA).unionByName(
        map_to_rows(
            routed_df.filter(is_broadcast), match_broadcast_shards, _SPAN_SCHEMA
        )
    )


def _build_hot_shard_automata(
    passages: DataFrame, routes: DataFrame, max_bytes: int
) -> dict[int, tuple]:
    """Build automata for the shards receiving the most passages, up to `max_bytes` of total text."""
    shard_stats = (
        passages.selectExpr("home AS shard", "length(text) AS size")
        .unionByName(routes.selectExpr("shard", "0 AS size"))
        .groupBy("shard")
        .agg(F.sum("size"), F.count("*").alias("arrivals"))
    )
    hot_shards = []
    for shard, size, _ in (
        shard_stats.orderBy(F.desc("arrivals"), "shard").limit(256).collect()
    ):
        if size <= max_bytes:
            hot_shards.append(shard)
            max_bytes -= size
    hot_passages = sorted(
        passages.filter(F.col("home").isin(hot_shards)).select("home", "text").collect()
    )
    return {
        shard: tuple(SuffixAutomaton.of(bytes(text).split() for _, text in shard_rows))
        for shard, shard_rows in groupby(hot_passages, key=itemgetter(0))
    }


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    results = []
    for text, duplicate_spans in iter_tuples([batch]):
        words, spans = text.split(), merged(duplicate_spans or [])
        bounds = [0, *chain.from_iterable(spans), len(words)]
        kept_words = list(
            chain.from_iterable(words[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        results.append(
            (len(words), len(words) - len(kept_words), spans, b" ".join(kept_words))
        )
    return dict(
        zip(("n_words", "n_removed", "removed_spans", "kept_text"), zip(*results))
    )


def merged(spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged_spans = []
    for start, end in sorted(map(itemgetter("start", "end"), spans)):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = merged_spans[-1][0], max(end, merged_spans[-1][1])
        else:
            merged_spans.append((start, end))
    return merged_spans


def _collect_distinct_spans() -> Column:
    """Collect a document's distinct spans. The result size is bounded by the document's length."""
    return F.collect_set(F.struct("start", "end")).alias("spans")


def _shard_id(passage_col: str) -> Column:
    return F.expr(f"{passage_col} div {PASSAGES_PER_SHARD}")
