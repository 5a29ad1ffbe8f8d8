"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

If no piece in a model crosses a word boundary, a text's token ids are the concatenated ids of its
marker-prefixed words. Each distinct chunk in the corpus is therefore encoded once, and the ids are
joined back by position. Chunk frequencies are skewed like word frequencies: frequent chunks are
looked up in a size-capped broadcast table, and only rare chunks go through a shuffle join.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from partdemand.llm.batches import (
    Columns,
    list_array,
    list_sizes,
    map_slices,
    sizes_to_offsets,
    map_to_struct,
    positions_in_runs,
    release_memory,
)
from partdemand.llm.frames import (
    fields,
    pack_columns,
    stage,
    valid_text,
    unpack_columns,
)
from partdemand.llm.words import Words, hash_strings
from partdemand.sources.scratch import drop_materialized

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Appending this protobuf message to a model file disables normalisation. It is a `normalizer_spec`
# with an empty character map, `add_dummy_prefix: false` and `remove_extra_whitespaces: false`.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")

# Token ids of a text's rare chunks and the id count per chunk. Flat arrays halve the shuffle size.
_RARE_CHUNK_COLUMNS = ("rare_ids", "rare_sizes")


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model, validated as safe for splitting text at word boundaries."""

    content: bytes
    cuts_at_newlines: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        content = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if MARKER not in pieces or any(
            re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces
        ):
            raise ValueError(f"Pieces of {path} can cross white space.")
        return cls(
            content, "<0x0A>" in pieces and not any("\n" in piece for piece in pieces)
        )

    def processor(self, normalizing: bool = True) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=(
                self.content if normalizing else self.content + _NO_NORMALIZATION
            )
        )


def encode(
    documents: DataFrame,
    model_path: str,
    round_trip: bool = False,
    max_broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Replace `text` with its SentencePiece token `ids`, without BOS or EOS tokens.

    `round_trip` adds a `decoded` column with the text decoded from those ids. Existing columns
    with these names are overwritten. Null text is treated as empty and yields no ids. Rows are
    encoded independently, even with a duplicate or null `doc_id`. `max_broadcast_bytes` affects
    the query plan but never the result. Long texts are not truncated, and empty input produces
    empty output.
    """
    model = PieceModel.load(model_path)
    chunk_table = stage(build_chunk_table(documents, model), "chunks")
    frequent, rare = _broadcast_frequent_chunks(chunk_table, max_broadcast_bytes)
    release_memory()

    slots = map_to_struct(
        lambda: _BroadcastChunkJoiner(model, frequent).slots,
        "slots array<int>",
        text=valid_text(),
    )
    packed = pack_columns(documents, key=F.struct(*_row_key()), slots=slots["slots"])
    packed = packed.withColumn("row", F.col("row").dropFields("text"))
    if rare is None:
        packed = packed.withColumns(
            dict.fromkeys(_RARE_CHUNK_COLUMNS, F.lit(None).cast("array<int>"))
        )
    else:
        packed = packed.join(
            _lookup_rare_chunk_ids(documents, rare, model, frequent), "key", "left"
        )
    drop_materialized(chunk_table)

    output_types = (
        {"ids": "array<int>", "decoded": "string"}
        if round_trip
        else {"ids": "array<int>"}
    )
    assembled = map_to_struct(
        lambda: partial(
            _BroadcastChunkJoiner(model, frequent).assemble, round_trip=round_trip
        ),
        ", ".join(map(" ".join, output_types.items())),
        slots=F.col("slots"),
        **{name: F.col(name) for name in _RARE_CHUNK_COLUMNS},
    )
    return unpack_columns(
        packed.select("row", assembled.alias("result")), fields("result", *output_types)
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column, overwriting it if present.

    Null ids are skipped and a null array is treated as empty. An out-of-vocabulary id fails the
    job. Rows are decoded independently without truncation, and empty input produces empty output.
    """
    content = Path(model_path).read_bytes()

    def make_decoder():
        processor = SentencePieceProcessor(model_proto=content)
        return lambda batch: {"text": _decode_batch(processor, batch["ids"])}

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return encoded.withColumn(
        "text", map_to_struct(make_decoder, "text string", ids=ids)["text"]
    )


def build_chunk_table(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct `chunk` in the corpus with its `count` and token `ids`."""

    def count_chunks(batch: pa.RecordBatch, splitter: _ChunkSplitter) -> Columns:
        chunks = splitter.cut(batch["text"])
        return {"chunk": chunks.vocabulary, "count": np.bincount(chunks.ids)}

    def make_encoder():
        processor = model.processor(normalizing=False)
        return lambda batch: {
            "ids": processor.encode(batch["chunk"].to_pylist(), num_threads=1)
        }

    counts = map_slices(
        documents.select(valid_text().alias("text")),
        lambda: partial(count_chunks, splitter=_ChunkSplitter(model)),
        "chunk string, count bigint",
    )
    ids = map_to_struct(make_encoder, "ids array<int>", chunk=F.col("chunk"))["ids"]
    return (
        counts.groupBy("chunk")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", ids)
    )


def _broadcast_frequent_chunks(
    chunk_table: DataFrame, max_bytes: int
) -> tuple[Broadcast, DataFrame | None]:
    """Broadcast the most frequent chunks that fit in `max_bytes`.

    Returns the broadcast and a DataFrame of the remaining chunks, or None if all of them fit.
    """
    freq_bucket = F.floor(4 * F.log2("count"))
    row_bytes = F.octet_length("chunk") + 4 * F.size("ids") + 20
    bucket_sizes = chunk_table.groupBy(freq_bucket).agg(F.sum(row_bytes)).collect()
    max_rare_bucket = -1
    for bucket, bucket_bytes in sorted(bucket_sizes, reverse=True):
        max_bytes -= bucket_bytes
        if max_bytes < 0:
            max_rare_bucket = bucket
            break

    # Sorting by descending frequency keeps most slot indices small, so they compress well.
    frequent = (
        chunk_table.filter(freq_bucket > max_rare_bucket)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    chunks, ids = (frequent[name].combine_chunks() for name in ("chunk", "ids"))
    hashes = hash_strings(chunks)
    hash_order = np.argsort(hashes).astype(np.int32)
    broadcast_chunks = chunk_table.sparkSession.sparkContext.broadcast(
        (chunks, ids, hashes[hash_order], hash_order)
    )
    rare = chunk_table.filter(freq_bucket <= max_rare_bucket).select("chunk", "ids")
    return broadcast_chunks, rare if max_rare_bucket >= 0 else None


def _row_key() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(valid_text()).alias("text_hash")]


def _lookup_rare_chunk_ids(
    documents: DataFrame, rare: DataFrame, model: PieceModel, frequent: Broadcast
) -> DataFrame:
    """Return the token ids of the rare chunks for each row `key`, in text order."""
    rare_chunks = map_to_struct(
        lambda: _BroadcastChunkJoiner(model, frequent).requests,
        "chunks array<string>",
        text=valid_text(),
    )
    key_cols = ["doc_id", "text_hash"]
    doc_chunks = documents.select(*_row_key(), rare_chunks.alias("requests"))
    doc_chunks = doc_chunks.selectExpr(
        *key_cols, "posexplode(requests.chunks) AS (position, chunk)"
    )
    matched = stage(doc_chunks.join(rare, "chunk").drop("chunk"), "rare-chunks")
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
    # A text's chunks are spread across all files, so map-side aggregation won't shrink the shuffle.
    rare_ids = (
        matched.repartition(*key_cols).groupBy(*key_cols).agg(ordered_ids.alias("ids"))
    )
    rare_ids = rare_ids.select(
        F.struct(*key_cols), F.flatten("ids"), F.transform("ids", F.size)
    )
    rare_ids = stage(rare_ids.toDF("key", *_RARE_CHUNK_COLUMNS), "rare-ids")
    drop_materialized(matched)
    return rare_ids


class _ChunkSplitter:
    """Applies the model's normalisation and splits texts before each run of whitespace markers."""

    def __init__(self, model: PieceModel):
        self.processor = model.processor()
        self._cuts_at_newlines = model.cuts_at_newlines

    def cut(self, texts: pa.Array) -> Words:
        normalized = [
            self.processor.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        text_offsets = sizes_to_offsets([len(text) for text in normalized])
        data = np.frombuffer(b"".join(normalized), np.uint8)
        first_byte, second_byte, third_byte = MARKER.encode()
        markers = np.flatnonzero(data == first_byte)
        markers = markers[
            (data[markers + 1] == second_byte) & (data[markers + 2] == third_byte)
        ]

        is_boundary = np.append((data == ord("\n")) & self._cuts_at_newlines, True)
        is_boundary[markers[np.diff(markers, prepend=-4) > 3]] = True
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, *map(pa.py_buffer, (chunk_offsets, data))
        )
        return Words.of_lists(
            list_array(
                np.searchsorted(chunk_offsets, text_offsets), chunks.cast(pa.string())
            )
        )


class _BroadcastChunkJoiner(_ChunkSplitter):
    """Joins the chunks in a task's texts against the broadcast table of frequent chunks."""

    def __init__(self, model: PieceModel, frequent: Broadcast):
        super().__init__(model)
        self._chunks, self._ids, self._hashes, self._by_hash = frequent.value

    def slots(self, batch: pa.RecordBatch) -> Columns:
        """Return each chunk's row index in the broadcast table, or -1 for rare chunks."""
        chunks, slots = self._look_up(batch["text"])
        return {"slots": list_array(chunks.offsets, slots)}

    def requests(self, batch: pa.RecordBatch) -> Columns:
        """Return the rare chunks of each text, in order."""
        chunks, slots = self._look_up(batch["text"])
        rare_chunks = chunks.vocabulary.take(chunks.ids[slots < 0])
        return {
            "chunks": list_array(
                sizes_to_offsets(chunks.totals(slots < 0)), rare_chunks
            )
        }

    def assemble(self, batch: pa.RecordBatch, round_trip: bool) -> Columns:
        slots = np.array(batch["slots"].flatten())
        rare_sizes = batch["rare_sizes"].flatten().to_numpy()
        rare_ids = list_array(sizes_to_offsets(rare_sizes), batch["rare_ids"].flatten())
        slots[slots < 0] = len(self._ids) + np.arange(len(rare_ids))
        ids_by_chunk = pa.concat_arrays(
            [self._ids, rare_ids.cast(self._ids.type)]
        ).take(slots)
        row_offsets = sizes_to_offsets(list_sizes(ids_by_chunk))[
            sizes_to_offsets(list_sizes(batch["slots"]))
        ]
        ids = list_array(row_offsets, ids_by_chunk.flatten())
        return {
            "ids": ids,
            "decoded": _decode_batch(self.processor, ids) if round_trip else None,
        }

    def _look_up(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Find candidate rows in the broadcast table by hash, then match chunks exactly."""
        chunks = self.cut(texts)
        hashes = np.sort(hash_strings(chunks.vocabulary))
        starts, ends = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        probe_indices = np.repeat(np.arange(len(hashes)), ends - starts)
        candidate_rows = self._by_hash[
            starts[probe_indices] + positions_in_runs(probe_indices)
        ]
        match_indices = (
            pc.index_in(chunks.vocabulary, self._chunks.take(candidate_rows))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            chunks,
            np.append(candidate_rows, np.int32(-1))[match_indices][chunks.ids],
        )


def _decode_batch(processor: SentencePieceProcessor, ids: pa.Array) -> list[str]:
    flat_ids = ids.flatten().to_numpy()
    row_ranges = pairwise(sizes_to_offsets(list_sizes(ids)).tolist())
    return [
        processor.decode(flat_ids[start:end]) if end > start else ""
        for start, end in row_ranges
    ]
