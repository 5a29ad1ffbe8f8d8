"""End-to-end tests for the output of each pipeline stage. The email address and texts are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from partdemand.llm.frames import stage
from partdemand.llm.queries import PIECE_MODEL, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"
ORIGINAL, COPY, NEAR_COPY, TOXIC, PERSONAL, LONG = range(1000, 1006)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list[list]:
    """Return the input rows, followed by the output rows of each pipeline stage."""
    texts = {i: generate_text(i, 80) + " zorgish" * (i % 5 == 0) for i in range(400)}
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=500))
    texts |= {
        ORIGINAL: generate_text("original", 200),
        COPY: generate_text("original", 200),
        NEAR_COPY: apply_random_edits(generate_text("original", 200), 0, 2),
        TOXIC: generate_text("toxic", 80) + " zorgish",
        PERSONAL: generate_text("personal", 80) + " ann@a.example",
        None: generate_text("no id", 80),
        LONG: generate_text("long", 20_000, 300),
    }
    rows = [
        (
            doc_id,
            text,
            ("en", None)[i % 2],
            "web" if i % 9 else None,
            len(text or ""),
            "mine",
        )
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    input_dir = tmp_path_factory.mktemp("pipeline")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(300)]
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )

    stage_dfs = [with_conflicting_columns(table(spark, [*rows, rows[1]], SCHEMA))]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], str(input_dir)), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows: list) -> list[int | None]:
    return [row.doc_id for row in rows]


def test_classifier_drops_toxic_and_keeps_clean_documents(outputs):
    toxic_ids = {TOXIC, *range(0, 400, 5)}
    assert not toxic_ids & set(ids(outputs[1]))
    assert {*range(400), ORIGINAL, COPY, NEAR_COPY, PERSONAL, None} - toxic_ids <= set(
        ids(outputs[1])
    )
    assert LONG in ids(outputs[3])


def test_deduplication_keeps_one_document_per_cluster(outputs):
    assert set(ids(outputs[1])) - set(ids(outputs[2])) == {COPY, NEAR_COPY}
    assert (ids(outputs[1]).count(1), ids(outputs[2]).count(1)) == (2, 1)


def test_redaction_modifies_only_documents_with_pii(outputs):
    (changed_row,) = set(outputs[3]) - set(outputs[2])
    assert len(outputs[3]) == len(outputs[2])
    assert (changed_row.text, changed_row.n_chars) == (
        generate_text("personal", 80) + " [EMAIL]",
        len(changed_row.text),
    )


def test_mixing_downsamples_largest_source(outputs):
    share_before, share_after = (
        [row.source for row in rows].count("web") / len(rows) for rows in outputs[3:5]
    )
    assert set(outputs[4]) < set(outputs[3]) and share_after < share_before - 0.03


def test_every_sampled_document_is_encoded(outputs):
    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    assert {row.doc_id: (row.ids, row.kept) for row in outputs[5]} == {
        row.doc_id: (reference_tokenizer.encode(row.text), "mine") for row in outputs[4]
    }
