"""Sample a corpus to match target token shares on several attributes, using only Spark SQL.

Tokens are aggregated into one cell per combination of attribute values. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), scales the cells to each attribute's targets in turn
until all are met, giving the feasible mixture closest to the corpus. Sampling is without
replacement: a cell is capped at its available tokens, and other cells cover the shortfall.
"""

import json
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partdemand.llm.frames import pack_columns, stage, unpack_columns
from partdemand.operators.joins import lookup
from partdemand.sources.scratch import drop_materialized


@dataclass(frozen=True)
class Target:
    """Target token shares in the sample for the values of one column.

    Values listed in `shares` get that share. The rest split the remainder in proportion to their
    token counts raised to `exponent`: 1 preserves their proportions and 0 makes them uniform.
    Upweighting relative to the largest is capped at `max_boost`, so a rare value cannot starve the
    others. Shares are normalized to sum to one over the values present in the data.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0
    max_boost: float = float("inf")

    def __post_init__(self):
        if (
            min(self.shares.values(), default=0) < 0
            or self.exponent < 0
            or self.max_boost < 1
        ):
            raise ValueError(
                "Shares and exponent must not be negative, nor max_boost below 1."
            )


BALANCED = {
    "source": Target(exponent=0.7, max_boost=2.0),
    "lang": Target(exponent=0.85, max_boost=1.25),
    "topic": Target(exponent=0.95, max_boost=1.1),
}


@dataclass(frozen=True)
class RakingConfig:
    """Sample size and convergence settings for raking.

    `token_budget` is the expected number of sampled tokens. It defaults to `fill` times the size at
    which the scarcest value would be exhausted; the slack allows all targets to be met jointly. The
    default depends only on marginal totals, so a rare combination of values cannot reduce it.

    Raking stops when a sweep reallocates at most a `tolerance` fraction of the sample, or after
    `max_sweeps`. Targets are met if no share then deviates by more than `max_error`. Up to
    `max_task_cells` cells are aggregated in one task without a shuffle; more use a groupBy and join.
    """

    token_budget: float | None = None
    fill: float = 0.9
    tolerance: float = 1e-5
    max_sweeps: int = 1000
    max_error: float = 1e-3
    max_task_cells: int = 100_000


@dataclass(frozen=True)
class Mixture:
    """Calibrated sampling probabilities and fit diagnostics.

    `cells` has a sampling `probability` for each `cell`, a combination of values of `columns`.
    `shares` lists each `column` and `value` with its `tokens`, `target_share` and `achieved_share`
    of the `token_budget`. `error` is the maximum absolute difference between those shares, and
    `settled` is false if raking reached the sweep limit without converging.
    """

    columns: Sequence[str]
    cells: DataFrame
    shares: DataFrame
    token_budget: float
    error: float
    settled: bool


class TargetsNotMet(UserWarning):
    """The mixture misses at least one target. See `Mixture.shares` for the deviations."""


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target] = BALANCED,
    raking: RakingConfig = RakingConfig(),
    seed: int = 0,
) -> DataFrame:
    """Fit a mixture with `calibrate` and apply it to the documents with `sample`."""
    return sample(documents, calibrate(documents, targets, raking), seed)


def calibrate(
    documents: DataFrame,
    targets: Mapping[str, Target] = BALANCED,
    raking: RakingConfig = RakingConfig(),
) -> Mixture:
    """Fit sampling probabilities by raking the documents' `n_tokens` to the per-column targets.

    Null is treated as a regular value. Targets can conflict, for example when a source has only
    one language. In that case the last target takes priority and a `TargetsNotMet` warning is issued.
    """
    cells = (
        _with_cell(documents, list(targets))
        .groupBy("cell")
        .agg(F.expr("sum(tokens) tokens"))
    )
    fitted, budget, converged = _rake_cells(
        cells.filter("tokens > 0"), list(targets.values()), raking
    )
    shares = (
        fitted.select("*", F.posexplode("cell").alias("axis", "value"))
        .groupBy(F.get(F.lit(list(targets)), "axis").alias("column"), "value")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.max(F.get("targets", "axis")).alias("target_share"),
            F.expr(
                f"try_divide(sum(tokens * probability), {float(budget)}D) AS achieved_share"
            ),
        )
    )
    error = (
        shares.selectExpr("max(abs(achieved_share - target_share))").first()[0] or 0.0
    )
    if error > raking.max_error:
        reason = (
            "the corpus cannot meet all targets"
            if converged
            else "raking has not converged"
        )
        warnings.warn(
            TargetsNotMet(f"A share is off by {error:.4f}: {reason}."), stacklevel=2
        )
    cells = fitted.select("cell", "tokens", "probability")
    return Mixture(list(targets), cells, shares, budget, error, converged)


def sample(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add the calibrated `probability` and a `sampled` flag, overwriting those columns if present.

    Rows with a null or non-positive token count, or an unknown cell, get probability 0. Sampling
    hashes `doc_id`, the cell, the token count and the seed, so it is deterministic across runs and
    duplicate rows. Empty input returns no rows.
    """
    packed = _with_cell(documents, mixture.columns)
    probability = F.expr("coalesce(if(tokens > 0, probability, NULL), 0D)")
    uniform_draw = (
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "row.doc_id", "cell", "tokens"), 11
        )
        / 2**53
    )
    return unpack_columns(
        lookup(packed, mixture.cells.drop("tokens"), "cell", "left"),
        {"probability": probability, "sampled": uniform_draw < probability},
    )


def _with_cell(documents: DataFrame, columns: Sequence[str]) -> DataFrame:
    cell = F.array(*(F.col(name).cast("string") for name in columns))
    return pack_columns(documents, cell=cell, tokens=F.greatest("n_tokens", F.lit(0)))


def _rake_cells(
    cells: DataFrame, targets: Sequence[Target], raking: RakingConfig
) -> tuple[DataFrame, float, bool]:
    """Return the raked cells with `targets` and `probability`, the budget and a convergence flag.

    A cell's `rate` is the product of one scaling factor per attribute value. Its probability is
    that rate capped at 1.
    """
    cells = stage(cells, "cells")
    single_task = cells.count() <= raking.max_task_cells
    sweeps_per_plan = 4 if single_task else 1
    for axis in range(len(targets)):
        cells = _with_totals(
            cells, axis, single_task, {f"margin_{axis}": "sum(tokens)"}
        )
    cells = _with_target_shares(stage(cells, "margins"), targets)
    budget_limits = (
        f"try_divide(margin_{axis}, targets[{axis}])" for axis in range(len(targets))
    )
    max_budget_expr = f"min(least({', '.join(budget_limits)}, NULL))"
    max_budget, total_tokens = cells.selectExpr(max_budget_expr, "sum(tokens)").first()
    budget = (
        raking.fill * (max_budget or 0)
        if raking.token_budget is None
        else raking.token_budget
    )

    initial_rate = F.lit(budget / (total_tokens or 1))
    fitted = cells.select("cell", "tokens", "targets", initial_rate.alias("rate"))
    materialized, converged = [], False
    for sweep in range(1, raking.max_sweeps + 1):
        fitted = fitted.withColumn("before", F.expr("least(rate, 1)"))
        for axis in range(len(targets)):
            fitted = _scale_rates(fitted, axis, single_task, budget)
        if sweep % sweeps_per_plan == 0:
            fitted = stage(fitted, "raking")
            drop_materialized(*materialized)
            materialized = [fitted]
            token_delta = fitted.selectExpr(
                "sum(tokens * abs(least(rate, 1) - before))"
            ).first()[0]
            if converged := (token_delta or 0) <= raking.tolerance * budget:
                break
    return (
        fitted.withColumn("probability", F.expr("round(least(rate, 1), 9)")),
        budget,
        converged,
    )


def _scale_rates(
    cells: DataFrame, axis: int, single_task: bool, budget: float
) -> DataFrame:
    """Scale each value's sampling rates towards its target without overshooting.

    Unsaturated cells (rate < 1) absorb the adjustment. When scaling down, this holds only until
    the lowest saturated rate also drops below 1.
    """
    agg_exprs = {
        "full": "sum(if(rate >= 1, tokens, 0))",
        "free": "sum(if(rate < 1, tokens * rate, 0))",
        "lowest_full": "min(if(rate >= 1, rate, NULL))",
    }
    target_tokens = f"targets[{axis}] * {float(budget)}D"
    unsaturated_factor = f"try_divide({target_tokens} - `full`, free)"
    factor = f"""if(
        {target_tokens} >= `full` + free,
        coalesce({unsaturated_factor}, 1),
        least({target_tokens} / (`full` + free), greatest({unsaturated_factor}, 1 / lowest_full)))"""
    # Cap the rates, since conflicting targets make some of them diverge.
    rate = F.expr(f"least(rate * least({factor}, 1E100), 1E100)")
    return (
        _with_totals(cells, axis, single_task, agg_exprs)
        .withColumn("rate", rate)
        .drop(*agg_exprs)
    )


def _with_totals(
    cells: DataFrame, axis: int, single_task: bool, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Add aggregates over all cells that have the same value on the axis."""
    # Wrap the key in an array to make the join null-safe.
    key = f"array(cell[{axis}])"
    if single_task:
        window_exprs = (
            f"{expr} OVER (PARTITION BY {key}) AS `{name}`"
            for name, expr in agg_exprs.items()
        )
        return cells.coalesce(1).selectExpr("*", *window_exprs)
    keyed = cells.withColumn("value", F.expr(key))
    totals = keyed.groupBy("value").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    return lookup(keyed, totals, "value").drop("value")


def _with_target_shares(cells: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Add a `targets` array holding the target share of the cell's value on each axis."""
    explicit_shares = [
        _explicit_share(target, F.col("cell")[axis])
        for axis, target in enumerate(targets)
    ]
    margins = [F.col(f"margin_{axis}") for axis in range(len(targets))]
    implicit_margins = [
        F.when(F.isnull(share), margin)
        for share, margin in zip(explicit_shares, margins)
    ]
    max_margins = cells.agg(*map(F.max, implicit_margins)).first()
    implicit_weights = [
        margin
        * F.least(
            F.pow(F.lit(max_margin) / margin, 1 - target.exponent),
            F.lit(target.max_boost),
        )
        for target, margin, max_margin in zip(targets, implicit_margins, max_margins)
    ]
    # Prorate each value's weight across its cells so that it is counted only once in the sum.
    weight_margin_pairs = zip(explicit_shares + implicit_weights, 2 * margins)
    sums = cells.agg(
        *(
            F.sum(weight * F.col("tokens") / margin)
            for weight, margin in weight_margin_pairs
        )
    ).first()

    shares = []
    for axis in range(len(targets)):
        explicit_total, implicit_total = (
            total or 0.0 for total in sums[axis :: len(targets)]
        )
        remainder = max(1 - explicit_total, 0.0) if implicit_total else 0.0
        share = F.coalesce(
            explicit_shares[axis],
            implicit_weights[axis] * remainder / (implicit_total or 1.0),
        )
        shares.append(share / (explicit_total + remainder or 1.0))
    return cells.withColumn("targets", F.array(*shares))


def _explicit_share(target: Target, value: Column) -> Column:
    shares = F.from_json(F.lit(json.dumps(dict(target.shares))), "map<string, double>")
    return F.try_element_at(shares, value)
