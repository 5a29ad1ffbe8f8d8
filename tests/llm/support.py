"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partdemand.llm.batches import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words \n",
    "no\xa0break em\x1cseparator\x85next \x00nul",
    "ÉCOLE Straße İstanbul ΟΔΟΣ é ́a 日本語のテキスト 😀👍🏽",
    "▁a▁▁b ▁ <s> </s> <unk> <0x0A> a<|endoftext|>b <|ENDOFTEXT|> it's 'S 1234.5",
    "line\nline\n\n \n \nline \nline\r\nline",
    "again " * 80,
    "x" * 3000,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "result",
    "spans",
    "size",
    "count",
    "digest",
    "cell",
    "slots",
    "a.b",
)


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(word_id: int) -> str:
    return "".join(
        "ba de fi go hu ka le mi no ru".split()[int(digit)] for digit in str(word_id)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = word(rng.randrange(10**6, 10**7))
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 3
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    pa_table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(pa_table).repartition(parts)


def with_edge_case_rows(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows plus edge-case texts, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string", parts)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting lists to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
