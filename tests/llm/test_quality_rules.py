import math
import random

import pytest
from pyspark.sql import functions as F

from partdemand.llm import quality_rules
from partdemand.llm.quality_rules import (
    RiskLimit,
    apply_quality_rules,
    binomial_upper_bound,
)
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    generate_text,
    table,
    with_edge_case_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_text_with_symbols(seed: int, symbol_rate: float) -> str:
    rng = random.Random(seed)
    return " ".join(
        word + "#" * (rng.random() < symbol_rate)
        for word in generate_text(seed, 80).split()
    )


def test_signals_match_reference_and_only_base_rules_apply_without_labels(spark):
    boundary_texts = [
        generate_text(1, 49),
        generate_text(2, 50),
        f"{generate_text(3, 15)} {generate_text(4, 30)} {generate_text(3, 15)}",
    ]
    rows = with_edge_case_rows(
        [
            *boundary_texts,
            generate_text(5, 300, 6),
            generate_text(6, 400_000),
            generate_text_with_symbols(7, 1),
        ]
    )
    docs_df = documents(spark, rows).withColumn("lang", F.lit(None).cast("string"))
    evaluated_df = apply_quality_rules(
        docs_df, table(spark, [(0, None), (None, 1), (-5, 0)], LABELS_SCHEMA)
    )
    expected = [(doc_id, *brute_force.signals(text)) for doc_id, text in rows]
    actual_df = evaluated_df.select(
        "doc_id", *quality_rules.SIGNALS[:5], "base_failed", "kept"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*row, not row[-1]) for row in expected
    )


def test_holdout_false_rejection_rate_is_within_limit_per_stratum(spark):
    """Good texts in 'math' contain symbols, so a threshold calibrated on 'plain' would reject them."""
    rng, rows, labels = random.Random(0), [], []
    strata = [("plain", 0.05)] * 5000 + [(None, 0.05)] * 1000 + [("math", 0.9)] * 1000
    for doc_id, (lang, max_good_symbol_rate) in enumerate(
        [*strata, *[("rare", 0.05)] * 40]
    ):
        is_good = rng.random() < 0.7
        symbol_rate = (
            rng.uniform(0, max_good_symbol_rate) if is_good else rng.uniform(0.4, 1)
        )
        rows.append((doc_id, generate_text_with_symbols(doc_id, symbol_rate), lang))
        labels.append((doc_id, int(is_good)))
    docs_df = table(spark, rows, "doc_id bigint, text string, lang string")
    evaluated_df = apply_quality_rules(
        docs_df, table(spark, labels[::2], LABELS_SCHEMA), limit=RiskLimit(0.1)
    )

    holdout_groups = evaluated_df.join(
        table(spark, labels[1::2], LABELS_SCHEMA), "doc_id"
    ).groupBy("stratum", "quality")
    stats = holdout_groups.agg(
        F.expr("avg(int(NOT kept))"), F.max("false_rejection_bound")
    ).collect()
    rejection_rates = {
        (stratum[0], is_good): rate for stratum, is_good, rate, _ in stats
    }
    bounds = {stratum[0]: bound for stratum, _, _, bound in stats}
    assert all(rejection_rates[lang, 1] <= 0.1 for lang in bounds)
    assert rejection_rates["plain", 0] > 0.9 and rejection_rates[None, 0] > 0.9
    assert bounds["plain"] < bounds[None] <= 0.1
    assert bounds["rare"] is None and rejection_rates["rare", 0] == 0


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    rows = [
        (doc_id, generate_text_with_symbols(doc_id % 10, doc_id % 2), "en")
        for doc_id in range(2000)
    ]
    labels_df = table(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(2000)], LABELS_SCHEMA
    )
    evaluated_df = apply_quality_rules(
        table(spark, rows, "doc_id bigint, text string, lang string"), labels_df
    )
    assert to_multiset(evaluated_df.select("kept", "false_rejection_bound")) == {
        (True, None): 2000
    }


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (1, 93), (7, 200), (199, 200)]
)
def test_binomial_upper_bound_is_exact(events, trials):
    rate = binomial_upper_bound(events, trials, 0.05)
    probabilities = (
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert sum(probabilities) == pytest.approx(0.05)


def test_binomial_upper_bound_is_one_when_events_equal_trials():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(5, 5, 0.05) == 1


def test_filter_decisions_match_reference_calibration(spark, data_root):
    input_dir = data_root / "sf0.1"
    docs_df, labels_df = (
        spark.read.parquet(f"{input_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    signals = [
        row.asDict() for row in quality_rules.compute_text_signals(docs_df).collect()
    ]
    is_good = {
        row.doc_id: row.quality > 0
        for row in labels_df.collect()
        if row.quality is not None
    }
    actual_df = apply_quality_rules(docs_df, labels_df).select("doc_id", "kept")
    expected = brute_force.compute_calibrated_decisions(signals, is_good)
    assert dict(actual_df.collect()) == expected
    assert any(
        not row["base_failed"] and not expected[row["doc_id"]] for row in signals
    )
