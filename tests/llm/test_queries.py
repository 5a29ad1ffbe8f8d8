"""The ready-made queries and the pipeline, on the sample tables and on empty ones."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from partdemand.llm import mixing, queries, queries_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.support import to_multiset

TABLES = ("documents", "labels", "pages", "embeddings")


def read(
    data_dir: str, name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    content = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*content.to_pydict().values()))


def run_reference_sql(statement: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).fetchall()


def compute_retention_rates(rows: list, data_dir: str) -> dict[tuple[int, int], float]:
    kept = {row.doc_id: row.kept for row in rows}
    shares = {}
    for doc_id, *flags in read(data_dir, "labels", ("doc_id", "quality", "toxic")):
        shares.setdefault(tuple(flags), []).append(kept[doc_id])
    return {flags: np.mean(verdicts) for flags, verdicts in shares.items()}


def quality_verdicts(rows, data_dir):
    expected = ((doc_id, *brute_force.signals(text)) for doc_id, text in read(data_dir))
    assert to_multiset(row[:7] for row in rows) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in rows)
    shares = compute_retention_rates(rows, data_dir)
    assert shares[1, 0] > 0.85 and shares[0, 0] < 0.4


def document_token_counts(rows, data_dir):
    library = Tokenizer.from_file(queries.tokenizer_path(queries.COUNTING_TOKENIZER))
    counts = (
        (doc_id, text or "", len(library.encode(text or "")))
        for doc_id, text in read(data_dir)
    )
    assert to_multiset(rows) == to_multiset(
        (doc_id, len(text.encode()), n, n > 2048) for doc_id, text, n in counts
    )


def archived_pages(rows, data_dir):
    assert to_multiset(rows) == to_multiset(
        brute_force.expected_warc_records(
            read(data_dir, "pages", ("page_id", "url", "html"))
        )
    )


def repeated_substrings(rows, data_dir):
    expected = brute_force.without_repeats(read(data_dir), 35)
    assert to_multiset(rows) == to_multiset(
        (*counts, sha256(kept)) for *counts, kept in expected
    )


def near_duplicates(rows, data_dir):
    assert to_multiset(rows) == to_multiset(
        brute_force.cluster_near_duplicates(read(data_dir))
    )


def balanced_mixture(rows, data_dir):
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        read(data_dir, columns=["doc_id"])
    )
    chances, drawn = np.array([(row.probability, row.sampled) for row in rows]).T
    assert drawn.mean() == pytest.approx(chances.mean(), abs=0.05)
    cells = Counter()
    counted = [row for row in rows if row.n_tokens]
    for row in counted:
        cells[row[1:4]] += row.n_tokens
    shares, supplies = zip(
        *(
            brute_force.compute_tempered_shares(
                cells, axis, target.exponent, target.max_boost
            )
            for axis, target in enumerate(mixing.BALANCED.values())
        )
    )
    expected = brute_force.solve_bounded_raking(cells, shares, 0.9 * min(supplies))
    assert {row[1:4]: row.probability for row in counted} == pytest.approx(
        expected, abs=1e-3
    )
    topics = Counter(row.topic for row in rows)
    assert rows[0].share_error < 1e-3 and max(topics.values()) < 0.5 * len(rows)


def document_grades(rows, data_dir):
    shares = compute_retention_rates(rows, data_dir)
    assert shares[1, 0] > 0.98 and shares[0, 0] < 0.1 and shares[1, 1] < 0.1


def nearest_neighbours(rows, data_dir):
    usable = [
        row for row in read(data_dir, "embeddings", ("vec_id", "embedding")) if row[1]
    ]
    ids, vectors = map(np.array, zip(*usable))
    truth = {
        (ids[at], ids[other])
        for at in np.flatnonzero(ids % 100 == 0)
        for other in np.argsort(np.linalg.norm(vectors - vectors[at], axis=1))[1:11]
    }
    assert len(rows) == len(truth)
    assert len(truth & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * len(truth)


def piece_round_trips(rows, data_dir):
    library = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = ((doc_id, library.encode(text or "")) for doc_id, text in read(data_dir))
    assert to_multiset(rows) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids) or ""),
        )
        for doc_id, ids in encoded
    )


def personal_data(rows, data_dir):
    texts = dict(read(data_dir))
    all_spans = dict(
        zip(texts, brute_force.expected_sanitised_spans(list(texts.values())))
    )
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_pii_spans(texts[row.doc_id])
        kinds = [span[0] for span in spans]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row[1:6] == (
            *map(kinds.count, ("email", "ip", "card", "phone")),
            sha256(listed),
        )
        assert row.spans == ",".join(
            f"{k}:{a}:{b}" for k, a, b in all_spans[row.doc_id]
        )


CHECKS = [
    nearest_neighbours,
    near_duplicates,
    repeated_substrings,
    quality_verdicts,
    document_token_counts,
    archived_pages,
    balanced_mixture,
    document_grades,
    piece_round_trips,
    personal_data,
]


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{data_dir}/{name}.parquet")[:0], folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("check", CHECKS)
def test_query_on_the_sample_tables(spark, data_dir, side_by_side, check):
    def run(check):
        rows = getattr(queries, check.__name__)(spark, data_dir).collect()
        check(rows, data_dir)
        if statement := getattr(queries_sql, check.__name__.upper(), None):
            assert to_multiset(rows) == to_multiset(
                run_reference_sql(statement, data_dir)
            )

    side_by_side(run)


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, *(getattr(queries, check.__name__) for check in CHECKS)],
)
def test_empty_tables_give_no_rows(spark, empty_dir, side_by_side, query):
    def run(query):
        assert query(spark, empty_dir).collect() == []

    side_by_side(run)
