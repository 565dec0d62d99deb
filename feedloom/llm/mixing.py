"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

A document's sampling rate is its expected number of copies. Among all rates that meet each source's target word count,
those with minimum relative entropy to a uniform rate of 1 are ``min(max_copies, exp(tilt * size))``, with one tilt per
source. Rates therefore change most for long documents, so a target is reached by changing few documents. The tilts
minimise a convex dual and are found by Newton's method.

Rates are rounded to copy counts by Pareto order sampling (Rosén, 1997): documents are rounded up, in a random order
that favours large fractional parts, until their source reaches its target word count.

All per-source state is held in distributed tables, so there is no limit on the number or size of sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.functions.sql import evaluate_once, exprs, lookup
from feedloom.llm.frames import unwrap_struct, wrap_in_struct
from feedloom.llm.words import words_expr
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.ordered import ordered_groups
from feedloom.workspace import stage, stage_with_metrics, unstage

# Convergence tolerance for Newton's method, relative to the target. Rounding makes up the residual.
_TOLERANCE = 1e-4
_DIGIT_BITS, _DIGITS = 8, 3

# Source keys are never null and sort in code point order, with the null source last.
_NAMED, _UNNAMED = "+", "~"
_SOURCE_KEY = f"coalesce(concat('{_NAMED}', source), '{_UNNAMED}') AS source_key"


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. ``sources`` holds each source's ``source_size``, ``target``, ``tilt`` and rounding ``cutoff``.

    ``shared_draws`` holds the random draws shared by multiple rows of a source, or ``None`` if there are none.
    """

    documents: DataFrame
    shared_draws: DataFrame | None
    sizes: DataFrame
    sources: DataFrame
    max_copies: int
    seed: int

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken``, ``copies`` and ``rate``."""
        return self._with_copies(self.sizes).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "rate",
        )

    def rows(self) -> DataFrame:
        """Return the sampled rows with all their columns, each repeated according to its copy count."""
        sizes = _redraw_duplicates(
            wrap_in_struct(self.documents, *_sampling_exprs(self.seed)),
            self.shared_draws,
        )
        return unwrap_struct(
            self._with_copies(sizes).selectExpr(
                "row", "explode(array_repeat(0, int(copies)))"
            )
        )

    def _with_copies(self, sizes: DataFrame) -> DataFrame:
        with_rates = _with_priorities(sizes, self.sources, self.max_copies)
        return with_rates.selectExpr(
            "*", "floor(rate) + IF(priority < cutoff, 1, 0) AS copies"
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> Mixture:
    """Allocate ``budget`` times the word count of ``documents`` (``doc_id``, ``source``, ``text``) across sources.

    ``weights`` is either a mapping by source name, defaulting to 0, or a sequence assigned cyclically to the sources
    in code point order. No document is sampled more than ``max_copies`` times; a source's shortfall is redistributed
    to the others by weight. Each source ends up within about half a document of its target.

    Null is a separate source and sorts last. A text that is null or has no words has size 0 and is never sampled.
    Random draws depend only on ``seed``, id and text, so results are reproducible and ids may be null. Duplicate rows
    are counted and rounded independently. Other columns do not affect sampling, and empty input produces empty output.
    """
    values = weights.values() if isinstance(weights, Mapping) else weights
    if not values or min(values) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and at least one copy."
        )
    sizes = stage(
        documents.selectExpr("doc_id", *_sampling_exprs(seed)), "document_sizes"
    )
    shared_draws = (
        sizes.groupBy("source_key", "draw").count().where("count > 1").drop("count")
    )
    shared_draws, (shared_draw_count,) = stage_with_metrics(
        shared_draws, "shared_draws", "count(*)"
    )
    if shared_draw_count:
        sizes = stage(_redraw_duplicates(sizes, shared_draws), "document_sizes")
    histogram = stage(sizes.groupBy("source_key", "size").count(), "size_histogram")
    sum_of_squares = _deterministic_sum("1D * size * size * count")
    moments = exprs(
        "sum(size * count) AS source_size",
        f"{sum_of_squares} AS squares",
        "max(size) AS longest",
    )
    sources = _with_weights(histogram.groupBy("source_key").agg(*moments), weights)
    tilts = _solve_tilts(
        histogram, _with_targets(sources, budget, max_copies), max_copies
    )
    source_params = stage(
        tilts.join(
            _find_rounding_cutoffs(sizes, tilts, max_copies), "source_key", "left"
        ),
        "mixed_sources",
    )
    unstage(histogram)
    return Mixture(
        documents,
        shared_draws if shared_draw_count else None,
        sizes,
        source_params,
        max_copies,
        seed,
    )


def _sampling_exprs(seed: int) -> list[str]:
    size = f"bigint(size({words_expr('text')}))"
    return [
        _SOURCE_KEY,
        _uniform_draw_expr(f"{seed}L, doc_id, text"),
        f"{evaluate_once(size)} AS size",
    ]


def _uniform_draw_expr(inputs: str) -> str:
    return f"(shiftrightunsigned(xxhash64({inputs}), 12) + 0.5D) / {2**52}D AS draw"


def _redraw_duplicates(sizes: DataFrame, shared_draws: DataFrame | None) -> DataFrame:
    """Rehash each duplicate row's draw with its occurrence number, so duplicates are not all rounded the same way."""
    if shared_draws is None:
        return sizes
    duplicates = matching(sizes, shared_draws).selectExpr(
        "*", "monotonically_increasing_id() AS row_no"
    )
    numbered = (
        ordered_groups(duplicates, shared_draws.columns, ["row_no"])
        .numbered("copy_no")
        .rows
    )
    redrawn = numbered.selectExpr(
        "* EXCEPT (draw, row_no, copy_no)", _uniform_draw_expr("draw, copy_no")
    )
    return join_lookup(
        sizes, shared_draws, shared_draws.columns, "left_anti"
    ).unionByName(redrawn)


def _sampling_rate_expr(max_copies: int) -> str:
    return f"IF(size = 0, 0D, least({max_copies}D, exp(tilt * size))) AS rate"


def _deterministic_sum(term: str) -> str:
    """Build a sum expression that uses decimals so the result does not depend on partition order."""
    return f"double(sum(CAST({term} AS DECIMAL(38, 9))))"


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_by_key = {
            _UNNAMED if name is None else _NAMED + name: f"{weight}D"
            for name, weight in weights.items()
        }
        return sources.selectExpr(
            "*", f"{lookup('source_key', weights_by_key, '0D')} AS weight"
        )
    ranked = (
        ordered_groups(
            sources.selectExpr("*", "0 AS corpus"), ["corpus"], ["source_key"]
        )
        .numbered("place")
        .rows
    )
    weight_literals = ", ".join(f"{weight}D" for weight in weights)
    return ranked.selectExpr(
        *sources.columns,
        f"array({weight_literals})[int((place - 1) % {len(weights)})] AS weight",
    )


def _with_targets(
    weighted_sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until no more sources are capped."""
    sources, (total_words,) = stage_with_metrics(
        weighted_sources, "weighted_sources", "coalesce(sum(source_size), 0)"
    )
    capacity = f"{max_copies} * source_size"
    words_per_weight = 0.0
    while words_per_weight < math.inf:
        is_capped = f"{capacity} <= weight * {words_per_weight}D"
        sums = exprs(
            f"sum(IF({is_capped}, {capacity}, 0))",
            _deterministic_sum(f"IF({is_capped}, 0, weight)"),
        )
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.selectExpr(
        "*",
        f"IF(weight = 0, 0D, least({capacity}, weight * double('{words_per_weight}'))) AS target",
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` and compute its word shortfall (``missing``) with all rates rounded down.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is diagonal, so each
    iteration takes one aggregation for all sources. If a Newton step would leave the interval that brackets the
    solution, the solver falls back to bisection on a log scale.
    """
    # A tilt of -1000 or 1000 saturates every rate at exactly 0 or max_copies.
    initial_tilt = f"""CASE WHEN target = 0 THEN -1000 WHEN target = {max_copies} * source_size THEN 1000
        ELSE log_ratio * source_size / squares END"""
    constant_columns = ["source_key", "source_size", "target"]
    initial_state = sources.selectExpr(
        "*", "ln(try_divide(target, source_size)) AS log_ratio"
    ).selectExpr(
        *constant_columns,
        f"{initial_tilt} AS tilt",
        "least(log_ratio, try_divide(log_ratio, longest)) AS low",
        "greatest(log_ratio, try_divide(log_ratio, longest)) AS high",
    )
    derivatives = exprs(
        f"{_deterministic_sum('rate * size * count')} - target AS gradient",
        f"{_deterministic_sum(f'IF(rate < {max_copies}, rate * size * size * count, 0)')} AS hessian",
        "target - sum(floor(rate) * size * count) AS missing",
    )
    state = stage(initial_state, "tilts")
    unconverged = True
    while unconverged:
        with_rates = join_lookup(
            histogram, state.select(initial_state.columns), ["source_key"]
        ).selectExpr("*", _sampling_rate_expr(max_copies))
        evaluated = with_rates.groupBy(initial_state.columns).agg(*derivatives)
        bracketed = evaluated.selectExpr(
            "* EXCEPT (low, high)",
            "IF(gradient < 0, tilt, low) AS low",
            "IF(gradient > 0, tilt, high) AS high",
            "tilt - try_divide(gradient, hessian) AS newton",
            f"abs(gradient) <= greatest({_TOLERANCE}D * target, 0.5D) AS settled",
        )
        next_tilt = (
            "IF(low < newton AND newton < high, newton, sign(tilt) * sqrt(low * high))"
        )
        next_state = bracketed.selectExpr(
            *constant_columns,
            f"IF(settled, tilt, {next_tilt}) AS tilt",
            "low",
            "high",
            "missing",
            "settled",
        )
        previous_state = state
        state, (unconverged,) = stage_with_metrics(
            next_state, "tilts", "count_if(NOT settled)"
        )
        unstage(previous_state)
    return state.select(*constant_columns, "tilt", "missing")


def _with_priorities(
    sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Add each document's ``rate`` and ``priority`` for rounding up (lowest first, null for an integer rate)."""
    with_rates = join_lookup(sizes, sources, ["source_key"]).selectExpr(
        "*", _sampling_rate_expr(max_copies)
    )
    odds_numerator = "draw * (1 - rate % 1)"
    odds_denominator = "(rate % 1) * (1 - draw)"
    priority = f"floor({2 ** (_DIGIT_BITS * _DIGITS) - 1} * ({odds_numerator}) / ({odds_numerator} + {odds_denominator}))"
    return with_rates.selectExpr("*", f"IF(rate % 1 > 0, {priority}, NULL) AS priority")


def _find_rounding_cutoffs(
    sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Find the priority below which rounding up covers each source's shortfall, using radix selection to avoid a sort."""
    search_state = tilts.where("missing > 0").selectExpr(
        "source_key", "tilt", "missing", "0L AS prefix"
    )
    for shift in reversed(range(0, _DIGIT_BITS * _DIGITS, _DIGIT_BITS)):
        binned = _with_priorities(sizes, search_state, max_copies).selectExpr(
            "*", f"shiftright(priority, {shift}) AS bin"
        )
        bins = binned.where(f"shiftright(bin, {_DIGIT_BITS}) = prefix").groupBy(
            "source_key", "tilt", "missing", "bin"
        )
        shortfall_expr = "missing + words - sum(words) OVER (PARTITION BY source_key ORDER BY bin) AS missing"
        bin_shortfalls = bins.agg(*exprs("sum(size) AS words")).selectExpr(
            "* EXCEPT (missing)", shortfall_expr
        )
        last_bin_agg = exprs("max(struct(bin AS prefix, tilt, missing, words)) AS last")
        cutoff_bins = (
            bin_shortfalls.where("missing > 0").groupBy("source_key").agg(*last_bin_agg)
        )
        search_state = stage(
            cutoff_bins.select("source_key", "last.*"), "cutoff_digits"
        )
    return search_state.selectExpr(
        "source_key", "prefix + IF(2 * missing > words, 1, 0) AS cutoff"
    )
