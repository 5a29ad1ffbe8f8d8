"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Implements Learn then Test (Angelopoulos et al., 2021). One third of the labelled texts is used to
propose candidate cutoff sets, ordered from lenient to strict. The other two thirds are the holdout:
each stratum runs fixed-sequence testing on the candidates with an exact binomial bound, and the
significance level is split across strata (Bonferroni correction).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.llm.batches import Columns, map_to_struct, sorted_distinct, iter_tuples
from partdemand.llm.frames import stage, valid_text
from partdemand.llm.words import Words, combine, group_equal_values, reduce_windows
from partdemand.operators.joins import lookup

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = "[#*$%&|<>]"

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
)

# Each rule is a (numerator, denominator) pair and rejects texts whose ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
    "capitals": ("n_capital_words", "n_words"),
    "short_words": ("n_words", "word_chars"),
    "long_words": ("word_chars - n_words", "word_chars"),
}

# Ratios and cutoffs are integer per-mille values, so the maximum cutoff disables a rule.
_PER_MILLE = 1000
# Fraction of the risk limit a single rule may use on the training split, one per candidate.
_RISK_BUDGET_FRACTIONS = (0, 1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 1)


@dataclass(frozen=True)
class RiskLimit:
    """Maximum false rejection rate per stratum, and the confidence that all strata meet it."""

    false_rejection: float = 0.05
    confidence: float = 0.95


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Evaluate each row of `documents` against cutoffs calibrated on `labels` (doc_id, quality).

    Returns the `compute_text_signals` columns except `text_hash`, plus `kept`, `failed_rules` and
    the stratum's `false_rejection_bound`. The guarantee covers good documents that pass the fixed
    base rules. A stratum with too few labels to validate any cutoffs falls back to the base rules
    and has a null bound. Null is a valid stratum, and duplicate rows get the same result. A ratio
    equal to its cutoff passes. Null text has no words, long texts are not truncated, other
    columns are ignored, and empty input produces empty output.
    """
    signals = stage(compute_text_signals(documents, strata), "signals")
    with_cutoffs = lookup(
        signals, calibrate_cutoffs(signals, labels, limit), "stratum", "left"
    )
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(_rule_ratio_per_mille(rule) > F.col("cutoffs")[rule], rule)
                for rule in RULES
            )
        )
    )
    return with_cutoffs.select(
        "doc_id",
        "stratum",
        *SIGNALS,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
        "false_rejection_bound",
    )


def compute_text_signals(
    documents: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, the `SIGNALS` columns and `base_failed` per row.

    Null or blank text has all-zero signals, so it fails the minimum length base rule.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    signals = documents.select(
        "doc_id",
        F.array(*(F.col(name).cast("string") for name in strata)).alias("stratum"),
        F.xxhash64(valid_text()).alias("text_hash"),
        map_to_struct(lambda: _compute_batch_signals, schema, text=valid_text()).alias(
            "signals"
        ),
    ).select("doc_id", "stratum", "text_hash", "signals.*")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return signals.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _compute_batch_signals(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = combine(
        reduce_windows(words.hashes(), REPEAT_WINDOW)[starts], words.owners[starts]
    )
    repeat_starts = starts[group_equal_values(window_hashes)[1] > 1]
    repeat_mask = np.zeros(len(words.ids), bool)
    repeat_mask[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    lines = Words.of_lists(pc.split_pattern(batch["text"], "\n"))
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), ""))[
        lines.ids
    ]
    distinct_lines = sorted_distinct((lines.owners << 32 | lines.ids)[has_word])
    n_lines = lines.totals(has_word)
    return {
        "n_words": words.counts,
        "word_chars": words.vocabulary_totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.vocabulary_totals(
            pc.count_substring_regex(words.vocabulary, SYMBOLS)
        ),
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(batch)),
        "n_repeat_words": words.totals(repeat_mask),
        "n_lines": n_lines,
        "n_capital_words": words.vocabulary_totals(pc.utf8_is_upper(words.vocabulary)),
    }


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return per-rule `cutoffs`, holdout size `n_good` and the risk bound per labelled stratum.

    Duplicates are not independent samples, so texts are deduplicated within each stratum. A text
    is good if any of its labels is positive. Null labels and labels of unknown documents are
    ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") > 0).alias("good"))
    examples = (
        lookup(
            signals.filter("NOT base_failed"),
            doc_labels.filter("good IS NOT NULL"),
            "doc_id",
        )
        .groupBy(
            "stratum",
            "text_hash",
            *(_rule_ratio_per_mille(rule).alias(rule) for rule in RULES),
        )
        .agg(F.max("good").alias("good"))
    )
    examples = stage(examples, "examples")
    is_train = F.pmod("text_hash", F.lit(3)) == 0
    candidates = _propose_candidate_cutoffs(examples.filter(is_train), limit)

    rejection_flags = [
        F.greatest(*(F.col(rule) > cutoffs[rule] for rule in RULES))
        for cutoffs in candidates
    ]
    holdout = examples.filter(~is_train).groupBy("stratum")
    holdout_counts = holdout.agg(
        F.count_if("good").alias("n_good"),
        F.array(
            *(
                F.count_if(F.col("good") & is_rejected)
                for is_rejected in rejection_flags
            )
        ).alias("lost"),
        F.array(
            *(
                F.count_if(~F.col("good") & is_rejected)
                for is_rejected in rejection_flags
            )
        ).alias("caught"),
    )
    alpha = (1 - limit.confidence) / max(holdout_counts.count(), 1)

    def select_candidates(batch: pa.RecordBatch) -> Columns:
        selected = [
            _select_validated_candidate(*row, limit.false_rejection, alpha)
            for row in iter_tuples([batch])
        ]
        return dict(zip(("rung", "bound"), zip(*selected)))

    count_cols = {name: F.col(name) for name in ("lost", "caught", "n_good")}
    candidate_array = F.array(
        *(
            F.struct(*(F.lit(cutoffs[rule]).alias(rule) for rule in RULES))
            for cutoffs in candidates
        )
    )
    best = map_to_struct(
        lambda: select_candidates, "rung int, bound double", **count_cols
    )
    return holdout_counts.withColumn("best", best).select(
        "stratum",
        F.get(candidate_array, F.col("best.rung")).alias("cutoffs"),
        "n_good",
        F.col("best.bound").alias("false_rejection_bound"),
    )


def _rule_ratio_per_mille(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(f"{_PER_MILLE} * ({numerator}) div greatest({denominator}, 1)")


def _propose_candidate_cutoffs(
    examples: DataFrame, limit: RiskLimit
) -> list[dict[str, int]]:
    """For each risk budget, return the per-rule cutoffs maximising true minus false rejections."""
    histograms = {rule: np.zeros((2, _PER_MILLE + 1), np.int64) for rule in RULES}
    ratios = examples.unpivot("good", list(RULES), "rule", "share")
    for is_good, rule, ratio, count in (
        ratios.groupBy("good", "rule", "share").count().collect()
    ):
        histograms[rule][int(is_good), ratio] = count

    def find_best_cutoff(histogram: np.ndarray, risk_budget: float) -> int:
        true_rejections, false_rejections = histogram.sum(
            axis=1, keepdims=True
        ) - histogram.cumsum(axis=1)
        gain = np.where(
            false_rejections <= risk_budget * histogram[1].sum(),
            true_rejections - false_rejections,
            0,
        )
        best_cutoffs = np.flatnonzero(gain == gain.max())
        return (
            int(best_cutoffs[len(best_cutoffs) // 2]) if gain.max() > 0 else _PER_MILLE
        )

    return [
        {
            rule: find_best_cutoff(counts, fraction * limit.false_rejection)
            for rule, counts in histograms.items()
        }
        for fraction in _RISK_BUDGET_FRACTIONS
    ]


def _select_validated_candidate(
    false_rejections: list[int],
    true_rejections: list[int],
    n_good: int,
    max_risk: float,
    alpha: float,
) -> tuple[int | None, float | None]:
    """Return the best validated candidate's index and bound, or (None, None) if there is none.

    Fixed-sequence testing stops at the first failure, and any earlier candidate is a valid choice.
    """
    bounds = []
    for n_rejected in false_rejections:
        if (bound := binomial_upper_bound(n_rejected, n_good, alpha)) > max_risk:
            break
        bounds.append(bound)
    if not bounds:
        return None, None
    best_index = max(
        range(len(bounds)), key=lambda i: true_rejections[i] - false_rejections[i]
    )
    return best_index, bounds[best_index]


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= `events`) equals `alpha`."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = 0.0, 1.0
    while high - low > 1e-13:
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        )
        low, high = (
            (rate, high)
            if np.logaddexp.reduce(log_pmf) > math.log(alpha)
            else (low, rate)
        )
    return high
