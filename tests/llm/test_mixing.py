import random
from collections import Counter

import numpy as np
import pytest

from partdemand.llm import topics
from partdemand.llm.frames import stage
from partdemand.llm.mixing import (
    RakingConfig,
    Target,
    TargetsNotMet,
    calibrate,
    mix_to_targets,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    to_multiset,
    generate_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
CELLS_SCHEMA = "source string, lang string, n_tokens bigint"


def make_corpus() -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "web", "books", None])
        lang = rng.choice(["en", "en", "fr"] if source == "web" else ["en", "fr", "de"])
        rows.append((doc_id, source, lang, rng.choice("aab"), rng.randrange(1, 200)))
    return [
        *rows,
        rows[0],
        (None, "web", "en", "a", 5),
        (1, "web", "en", "a", 0),
        (2, "x", "y", "z", None),
    ]


def shares(rows: list, column: str, weight_column: str) -> dict:
    totals = Counter()
    for row in rows:
        totals[row[column]] += (row.n_tokens or 0) * row[weight_column]
    return {
        value: tokens / totals.total() for value, tokens in totals.items() if tokens
    }


def test_sample_matches_all_marginals_at_near_maximum_size(spark):
    targets = {
        "source": Target(exponent=0),
        "lang": Target({"en": 0.5, "fr": 0.3}),
        "topic": Target({"a": 3, "b": 2, "absent": 5}),
    }
    mixed_df = mix_to_targets(
        with_conflicting_columns(table(spark, make_corpus(), SCHEMA)), targets
    )
    rows = mixed_df.collect()
    expected_shares = {
        "source": {"web": 1 / 3, "books": 1 / 3, None: 1 / 3},
        "lang": {"en": 0.5, "fr": 0.3, "de": 0.2},
        "topic": {"a": 0.6, "b": 0.4},
    }
    for column, expected in expected_shares.items():
        assert shares(rows, column, "probability") == pytest.approx(expected, abs=1e-3)
        assert shares(rows, column, "sampled") == pytest.approx(expected, abs=0.02)
    assert len(rows) == len(make_corpus()) and {row.cell for row in rows} == {"mine"}
    min_source_tokens = min(
        sum(row.n_tokens for row in rows if row.source == source)
        for source in ("books", None)
    )
    weighted_tokens = sum((row.n_tokens or 0) * row.probability for row in rows)
    assert (
        weighted_tokens == pytest.approx(0.9 * 3 * min_source_tokens)
        and max(row.probability for row in rows) <= 1
    )
    assert not any(row.probability or row.sampled for row in rows if not row.n_tokens)


def test_sample_meets_token_budget_and_is_independent_of_partitioning(spark):
    targets = {"lang": Target({"de": 0}, exponent=0, max_boost=1.2)}
    first, second = (
        mix_to_targets(
            table(spark, make_corpus(), SCHEMA, n_partitions),
            targets,
            RakingConfig(100_000),
        ).collect()
        for n_partitions in (1, 5)
    )
    assert to_multiset(first) == to_multiset(second)
    assert sum((row.n_tokens or 0) * row.probability for row in first) == pytest.approx(
        100_000
    )
    probabilities = {row.lang: row.probability for row in first if row.n_tokens}
    assert probabilities["de"] == 0 and probabilities["fr"] == pytest.approx(
        1.2 * probabilities["en"]
    )


@pytest.mark.parametrize("max_task_cells", [0, 100])
def test_raking_matches_iterative_proportional_fitting(
    spark, side_by_side, max_task_cells
):
    tokens = np.array([[40, 30, 20], [35, 50, 100]])
    target_shares = ([0.6, 0.4], [0.2, 0.3, 0.5])
    fitted = tokens.astype(float)
    for _ in range(100):
        fitted *= (target_shares[0] / fitted.sum(axis=1))[:, None]
        fitted *= target_shares[1] / fitted.sum(axis=0)

    def check(max_task_cells):
        cells_df = table(
            spark,
            [(*map(str, index), n) for index, n in np.ndenumerate(tokens)],
            CELLS_SCHEMA,
        )
        targets = [
            Target({str(i): share for i, share in enumerate(marginal)})
            for marginal in target_shares
        ]
        config = RakingConfig(10, tolerance=1e-4, max_task_cells=max_task_cells)
        raked_cells = sorted(
            calibrate(
                cells_df, dict(zip(cells_df.columns, targets)), config
            ).cells.collect()
        )
        actual = [row.tokens * row.probability / 10 for row in raked_cells]
        assert actual == pytest.approx(fitted.ravel(), rel=1e-3)

    side_by_side(check)


def test_sparse_correlated_cells_saturate_and_match_exact_solution(spark):
    cells = {
        ("web", "en"): 9000,
        ("web", "fr"): 400,
        ("web", "de"): 3,
        ("books", "fr"): 1500,
    }
    cells |= {
        ("books", "en"): 600,
        ("news", "de"): 900,
        ("news", "en"): 250,
        ("news", "fr"): 40,
    }
    target_shares = [
        {"web": 0.4, "books": 0.38, "news": 0.22},
        {"en": 0.52, "fr": 0.31, "de": 0.17},
    ]
    cells_df = table(
        spark, [(*cell, tokens) for cell, tokens in cells.items()], CELLS_SCHEMA
    )
    mixture = calibrate(
        cells_df,
        dict(zip(cells_df.columns, map(Target, target_shares))),
        RakingConfig(5250),
    )
    expected = brute_force.solve_bounded_raking(cells, target_shares, 5250)
    actual = {tuple(row.cell): row.probability for row in mixture.cells.collect()}
    assert actual == pytest.approx(expected, abs=5e-3) and 1 in actual.values()
    assert mixture.settled and mixture.error < 1e-3


def test_single_document_in_rare_cell_does_not_shrink_sample(spark):
    cells = [("books", "fr"), *[("web", "en")] * 9]
    rows = [(i, *cells[i % 10], "a", 100) for i in range(10_000)]
    with pytest.warns(TargetsNotMet, match="cannot meet"):
        count_before, count_after = (
            mix_to_targets(table(spark, rows + extra_rows, SCHEMA))
            .filter("sampled")
            .count()
            for extra_rows in ([], [(-1, "books", "en", "a", 100)])
        )
    assert count_before > 5000 and count_after == pytest.approx(count_before, rel=0.01)


def test_conflicting_targets_warn_and_last_target_takes_precedence(spark):
    cells_df = table(spark, [("web", "en", 10), ("books", "fr", 10)], CELLS_SCHEMA)
    targets = {"source": Target({"web": 0.9}), "lang": Target({"en": 0.2})}
    with pytest.warns(TargetsNotMet, match="off by 0.7000"):
        mixture = calibrate(cells_df, targets)
    assert {row.value: row[3:] for row in mixture.shares.collect()} == {
        "web": pytest.approx((0.9, 0.2)),
        "books": pytest.approx((0.1, 0.8)),
        "en": pytest.approx((0.2, 0.2)),
        "fr": pytest.approx((0.8, 0.8)),
    }
    with pytest.warns(TargetsNotMet, match="not converged"):
        assert not calibrate(cells_df, targets, RakingConfig(max_sweeps=1)).settled


def test_recovers_synthetic_topics_across_languages(spark):
    def make_text(doc_id: int) -> str:
        topic_words = (
            f"t{doc_id % 3}{word}" for word in generate_text(doc_id, 20, 100).split()
        )
        language_words = (
            f"l{doc_id % 2}{word}" for word in generate_text(-doc_id, 100, 400).split()
        )
        return " ".join([*topic_words, *language_words])

    rows = [
        (doc_id, make_text(doc_id), [None, "en"][doc_id % 2]) for doc_id in range(900)
    ]
    rows += [(None, text, "xx") for text in [*EDGE_CASE_TEXTS, "x " * 500_000 + "y"]]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, lang string")
    )
    terms_df = stage(topics.with_terms(docs_df).drop("text"), "terms")
    actual = topics.with_topics(terms_df, topics.fit_topic_model(terms_df)).collect()

    topic_label_pairs = {
        (row.topic, row.doc_id % 3) for row in actual if row.doc_id is not None
    }
    assert len(topic_label_pairs) == len(dict(topic_label_pairs)) and len(
        actual
    ) == len(rows)
    assert all((row.topic == topics.NO_TOPIC) == (row.n_tokens == 0) for row in actual)
    assert max(row.n_tokens for row in actual) == 500_001
