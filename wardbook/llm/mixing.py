"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates that give each source its target word count, those closest in relative
entropy to sampling every document once are `exp(multiplier * size)`, capped at the maximum number
of copies. Each source's multiplier minimises a convex dual, whose gradient is the sampled word
count minus the target.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    first,
    floor,
    get,
    least,
    lit,
    log,
    log1p,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from wardbook.llm.frames import (
    null_safe_key,
    deterministic_uniform,
    with_exclusive_prefix_sum,
    word_count,
)
from wardbook.sources.scratch import materialize

MAX_COPIES = 3
_TOLERANCE = 1e-4
_MAX_STEPS = 200
# Maximum number of documents on each side of a source's cutoff whose rounding may be flipped.
_CANDIDATES_PER_SIDE = 64

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    length_tilt: float = 1.0,
    seed: int = 0,
    ids_only: bool = False,
) -> DataFrame:
    """Compute how many times to sample each document, from its `doc_id`, `source` and `text`.

    `weights` is either a mapping from source to weight, defaulting to 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The budget, `budget_share` of the
    total word count, is split between sources by weight. Each target is capped at `max_copies`
    times the size of its source, and the excess is redistributed. Adds these columns:

    - `size` and `source_size`: word counts of the text and its source, split on ASCII whitespace,
    - `target`: the target word count for its source,
    - `rate`: the fractional sampling rate, and `copies`: that rate rounded up or down.

    Rates are exponentially tilted by `size ** length_tilt`. At 1, long documents absorb most of the
    adjustment. At 0, entropy is measured per word, and all documents of a source get the same rate.

    A null source is treated as a separate source. A null or empty text has size 0 and is sampled
    once. Long texts are never truncated. Rows with the same id and size, including null ids, are
    rounded the same way. Empty input produces empty output.

    Other columns pass through, unless an added column overwrites them. This requires counting words
    twice, but avoids shuffling the texts as long as the per-source table is small enough for Spark
    to broadcast. With `ids_only`, `doc_id` is the only input column kept and words are counted once.
    """
    if max_copies < 1 or budget_share < 0:
        raise ValueError(
            "At least one copy must be allowed, and the budget cannot be negative"
        )
    size_cols = [
        "doc_id",
        null_safe_key("source").alias("source"),
        word_count().alias("size"),
    ]
    sizes = materialize(documents.select(*size_cols))
    histogram = materialize(sizes.groupBy("source", "size").agg(count("*").alias("n")))
    rates = _LengthWeightedRates(max_copies, length_tilt, seed)
    targets = _compute_source_targets(histogram, weights, budget_share, max_copies)
    plan = materialize(rates.round(sizes, rates.solve(histogram, targets)))

    rows = documents.select(struct("*").alias("row"), *size_cols)
    if ids_only:
        rows = sizes.withColumn("row", struct("doc_id"))
    added_cols = {name: col(name) for name in ("size", "source_size", "target")}
    row = col("row")
    for name, value in {
        **added_cols,
        "rate": rates.rate(),
        "copies": rates.copies(),
    }.items():
        row = row.withField(name, value)
    return rows.join(plan, "source").select(row.alias("row")).select("row.*")


def mix_sources(documents: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Repeat each row, unchanged, the number of times `plan_mix` computes with these options."""
    rows = documents.select("doc_id", "source", "text", struct("*").alias("given"))
    planned = plan_mix(rows, weights, **options)
    return planned.select("given", explode(array_repeat(lit(0), "copies"))).select(
        "given.*"
    )


def _compute_source_targets(
    histogram: DataFrame, weights: Weights, budget_share: float, max_copies: int
) -> DataFrame:
    """Return each source's `source_size` and `target`. The windows only see one row per source."""
    sources = histogram.groupBy("source").agg(
        F.sum(col("size") * col("n")).alias("source_size")
    )
    if isinstance(weights, Mapping):
        weight_values = list(weights.values())
        weight = lit(0.0)
        for name, value in weights.items():
            weight = when(
                col("source.source").eqNullSafe(name), float(value)
            ).otherwise(weight)
    else:
        weight_values = [float(value) for value in weights]
        source_index = (
            row_number().over(Window.orderBy(asc_nulls_last("source.source"))) - 1
        )
        weight = get(lit(weight_values), source_index % len(weight_values))
    if not weight_values or min(weight_values) < 0:
        raise ValueError("There must be weights, and none may be negative")
    cap = col("source_size") * float(max_copies)
    sources = sources.withColumns({"weight": weight, "cap": cap})

    # Water-filling: sources reach their caps in order of cap / weight. Assuming that all earlier
    # sources are capped gives each a candidate level (words per unit weight); the maximum is correct.
    window = Window.orderBy(try_divide("cap", "weight"), "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    usable_cap = when(col("weight") > 0, col("cap")).otherwise(0.0)
    budget_left = budget_share * F.sum("source_size").over(full_window) - (
        F.sum(usable_cap).over(window) - usable_cap
    )
    weight_left = (
        F.sum("weight").over(full_window) - F.sum("weight").over(window) + col("weight")
    )
    level = coalesce(F.max("level").over(full_window), lit(0.0))
    return sources.withColumn("level", try_divide(budget_left, weight_left)).select(
        "source", "source_size", least("cap", level * col("weight")).alias("target")
    )


class _LengthWeightedRates:
    """Sampling rates and their rounding, as expressions over `size` and the per-source columns."""

    def __init__(self, max_copies: int, length_tilt: float, seed: int) -> None:
        self._max_copies, self._seed = max_copies, seed
        self._feature = F.pow("size", lit(length_tilt))

    def rate(self) -> Column:
        """Return the sampling rate. The multiplier is infinite if the target is the cap or zero."""
        capped_rate = least(
            exp(col("multiplier") * self._feature), lit(self._max_copies)
        )
        return when(col("size") == 0, 1.0).otherwise(capped_rate)

    def copies(self) -> Column:
        """Return a document's rate, rounded up or down according to its source's plan."""
        sampling_key = self._ticket()
        is_exception = array_contains("exceptions", sampling_key).eqNullSafe(True)
        rounded_up = (sampling_key <= col("last_ticket")) != is_exception
        return (floor(self.rate()) + when(rounded_up, 1).otherwise(0)).cast("int")

    def solve(self, histogram: DataFrame, targets: DataFrame) -> DataFrame:
        """Add each source's `multiplier`, running Newton's method for all sources at once.

        One aggregation gives the dual's gradient and curvature. Steps are taken on the log of the
        word count, which is nearly linear, and fall back to bisection outside the known bounds.
        """
        infinity = float("inf")
        target = col("target")
        multiplier = col("multiplier")
        initial_multiplier = (
            when(target >= self._max_copies * col("source_size"), infinity)
            .when(target < 0.5, -infinity)
            .otherwise(0.0)
        )
        state = materialize(
            targets.withColumns(
                {
                    "multiplier": initial_multiplier,
                    "low": lit(-infinity),
                    "high": lit(infinity),
                }
            )
        )
        words = col("n") * col("size") * self.rate()
        slope = when(self.rate() < self._max_copies, words * self._feature).otherwise(
            0.0
        )
        sampled_words = col("taken")
        converged = (F.abs(sampled_words - target) <= _TOLERANCE * target) | (
            F.abs(multiplier) == infinity
        )
        low = when(sampled_words < target, multiplier).otherwise(col("low"))
        high = when(sampled_words > target, multiplier).otherwise(col("high"))
        newton = multiplier + log(try_divide(target, sampled_words)) * try_divide(
            sampled_words, "slope"
        )
        fallback = when(low == -infinity, 2 * high - 1 / col("source_size"))
        next_multiplier = when((newton > low) & (newton < high), newton).otherwise(
            coalesce(fallback, (low + high) / 2)
        )
        for _ in range(_MAX_STEPS):
            totals = (
                histogram.join(state, "source")
                .groupBy(*targets.columns, "multiplier", "low", "high")
                .agg(
                    _deterministic_sum(words).alias("taken"),
                    _deterministic_sum(slope).alias("slope"),
                )
            )
            state = materialize(
                totals.select(
                    *targets.columns,
                    when(converged, multiplier)
                    .otherwise(next_multiplier)
                    .alias("multiplier"),
                    low.alias("low"),
                    high.alias("high"),
                    converged.alias("solved"),
                )
            )
            if state.where(~col("solved")).isEmpty():
                return state.select(*targets.columns, "multiplier")
        raise ArithmeticError(f"The multipliers did not converge in {_MAX_STEPS} steps")

    def round(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Add to each source the sampling keys that determine which rates are rounded up.

        Documents are rounded up in key order while the total stays within the target, ending at
        `last_ticket`. A few `exceptions` near that cutoff are flipped to close the remaining gap.
        """
        joined = sizes.join(sources, "source")
        floor_words = F.sum(floor(self.rate()) * col("size"))
        headroom = materialize(
            joined.groupBy("source").agg((first("target") - floor_words).alias("room"))
        )
        words_per_key = (
            joined.groupBy("source", self._ticket().alias("ticket"))
            .agg(F.sum("size").alias("words"))
            .dropna(subset="ticket")
        )
        cumulative = with_exclusive_prefix_sum(
            words_per_key, "before", col("words"), ["ticket"], ["source"]
        )
        fits = col("before") + col("words") <= col("room")
        cutoffs = materialize(
            cumulative.join(headroom, "source")
            .groupBy("source", "room")
            .agg(
                F.max(when(fits, col("ticket")).otherwise(float("-inf"))).alias(
                    "last_ticket"
                ),
                (col("room") - F.sum(when(fits, col("words")).otherwise(0))).alias(
                    "gap"
                ),
                F.max("words").alias("longest"),
            )
        )
        # The gap is smaller than the longest document, so candidates near the cutoff are enough.
        is_near_cutoff = F.abs(col("before") - col("room")) <= 3 * col("longest")
        is_rounded_up = col("ticket") <= col("last_ticket")
        sign = when(is_rounded_up, -1).otherwise(1)
        distance_window = Window.partitionBy("source", is_rounded_up).orderBy(
            sign * col("ticket")
        )
        candidate = struct(
            is_rounded_up, "turn", "ticket", (sign * col("words")).alias("change")
        )
        exceptions = (
            cumulative.join(cutoffs, "source")
            .where(is_near_cutoff)
            .withColumn("turn", row_number().over(distance_window))
            .where(col("turn") <= _CANDIDATES_PER_SIDE)
            .groupBy("source", "gap")
            .agg(sort_array(collect_list(candidate)).alias("choices"))
            .select(
                "source",
                _select_rounding_adjustments(col("gap"), col("choices")).alias(
                    "exceptions"
                ),
            )
        )
        return sources.join(cutoffs, "source", "left").join(
            exceptions, "source", "left"
        )

    def _ticket(self) -> Column:
        """Return the Pareto sampling key: low if the rate's fractional part is large, null if zero.

        Selecting the lowest keys includes each document with probability close to that fraction.
        """
        fraction = self.rate() % 1
        uniform = deterministic_uniform(self._seed, "doc_id", "size")
        return log(uniform) - log1p(-uniform) - log(fraction) + log1p(-fraction)


def _select_rounding_adjustments(gap: Column, candidates: Column) -> Column:
    """Greedily select candidates whose changes sum to about the gap, and return their sampling keys.

    Tries both filling the gap from below and overshooting with the first candidate, then correcting.
    """

    def add_candidate(state: Column, candidate: Column) -> Column:
        selected = array_append(state["taken"], candidate["ticket"])
        return struct(
            (state["gap"] - candidate["change"]).alias("gap"), selected.alias("taken")
        )

    def run_greedy_pass(state: Column, max_ratio: int) -> Column:
        def add_if_fits(acc: Column, candidate: Column) -> Column:
            fits = try_divide(candidate["change"], acc["gap"]).between(0, max_ratio)
            is_new = ~array_contains(acc["taken"], candidate["ticket"])
            return when(fits & is_new, add_candidate(acc, candidate)).otherwise(acc)

        return aggregate(candidates, state, add_if_fits)

    initial = struct(gap.alias("gap"), array().cast("array<double>").alias("taken"))
    results = [
        run_greedy_pass(run_greedy_pass(state, 1), 2)
        for state in (initial, add_candidate(initial, candidates[0]))
    ]
    residuals = [
        struct(F.abs(result["gap"]), result["taken"].alias("taken"))
        for result in results
    ]
    return least(*residuals)["taken"]


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and reruns are bit-identical."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")
