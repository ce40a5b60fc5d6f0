"""Iterative sigma clipping: remove outliers from each group until convergence.

The retained values always form an interval. Each round splits a group's interval into a few thousand
*bins* and aggregates the moments of each, so that a group of any size fits in one row. Clipping passes then
run within that row as long as the bounds fall between bins. A bound that falls inside a bin ends the
round, and the next round starts from the narrower interval.

Moments are scaled by a power of two close to the values to avoid overflow when squaring.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup
from quotemill.operators.medians import build_histogram
from quotemill.workspace import materialize, release

# Prevents floating-point error from removing a value that lies exactly on a clipping bound.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-11
_MAX_EXPONENT = 1023


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, sigmas: float, num_bins: int = 4096
) -> DataFrame:
    """Return each group's ``kept_count``, ``removed_count`` and ``mean`` after clipping converges.

    Values must be positive and finite. Each pass removes those strictly more than ``sigmas`` sample standard
    deviations from the mean. A larger ``num_bins`` needs fewer rounds and does not affect the result.
    """
    if sigmas < 1:
        raise ValueError(
            "a limit below one standard deviation could remove every value"
        )
    histogram = materialize(
        build_histogram(df, [group_col], value_col).withColumnRenamed(
            value_col, "value"
        )
    )
    initial_state = _build_state(
        F.min("value"),
        F.max("value"),
        F.lit(0.0),
        F.lit(0.0),
        F.lit(False),
        F.lit(False),
    )
    states = materialize(
        histogram.groupBy(group_col).agg(
            F.sum("weight").alias("total"), initial_state.alias("state")
        )
    )
    while not (
        unconverged := Lookup.of(states.filter(~F.col("state.settled")), [group_col])
    ).is_empty():
        updated_states = _run_clipping_round(
            unconverged.join(histogram), group_col, sigmas, num_bins
        )
        states, previous_states = (
            materialize(states.filter("state.settled").unionByName(updated_states)),
            states,
        )
        release(previous_states, unconverged.table)
    release(histogram)
    kept_count = F.col("state.count").cast("bigint")
    return states.select(
        group_col,
        kept_count.alias("kept_count"),
        (F.col("total") - kept_count).alias("removed_count"),
        "state.mean",
    )


def _run_clipping_round(
    histogram: DataFrame, group_col: str, sigmas: float, num_bins: int
) -> DataFrame:
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    count = F.sum("weight")
    bin_id = F.floor(
        F.try_divide(num_bins * (F.log(value) - F.log(low)), F.log(high) - F.log(low))
    )
    scale = F.pow(2.0, F.least(F.floor(F.log2(value)), F.lit(_MAX_EXPONENT)))
    scaled = value / F.col("scale")
    key_cols = [group_col, "total", "low", "high"]
    # Grouping by weight allows unweighted aggregates, and n values have fewer than sqrt(2n) distinct weights.
    moments = _build_moments(
        F.min(value),
        F.max(value),
        F.col("scale"),
        count,
        F.avg(scaled),
        F.var_pop(scaled) * count,
    )
    initial_state = _build_state(
        low, high, F.lit(0.0), F.lit(0.0), F.lit(False), F.lit(False)
    )
    return (
        histogram.select("*", "state.low", "state.high")
        .filter(value.between(low, high))
        .withColumns({"part": bin_id, "scale": scale})
        .groupBy(*key_cols, "part", "scale", "weight")
        .agg(moments.alias("moments"))
        .groupBy(*key_cols, "part")
        .agg(_merge_moments(F.sort_array(F.collect_list("moments"))).alias("moments"))
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list("moments")).alias("parts"))
        # Each pass either ends the round or removes a bin, so one pass per bin is enough.
        .select(
            group_col,
            "total",
            F.aggregate(
                "parts",
                initial_state,
                lambda state, _: _apply_clipping_pass(state, sigmas),
            ).alias("state"),
        )
    )


def _apply_clipping_pass(state: Column, sigmas: float) -> Column:
    def update_state(moments: Column) -> Column:
        count, scale = moments["count"], moments["scale"]
        max_deviation = (
            sigmas
            * _LIMIT_TOLERANCE_FACTOR
            * F.sqrt(moments["squares"] / F.greatest(count - 1, F.lit(1.0)))
        )
        mean = F.greatest(
            moments["lowest"] / scale,
            F.least(moments["highest"] / scale, moments["mean"]),
        )
        low = F.greatest(moments["lowest"], (mean - max_deviation) * scale)
        high = F.least(moments["highest"], (mean + max_deviation) * scale)
        converged = (low == moments["lowest"]) & (high == moments["highest"])
        splits_bin = (moments["lowest"] < state["low"]) | (
            moments["highest"] > state["high"]
        )
        next_state = _build_state(low, high, count, mean * scale, converged, converged)
        return F.when(splits_bin, state.withField("round_over", F.lit(True))).otherwise(
            next_state
        )

    overlapping_bins = F.filter(
        "parts",
        lambda b: (b["highest"] >= state["low"]) & (b["lowest"] <= state["high"]),
    )
    return F.when(state["round_over"], state).otherwise(
        F.transform(F.array(_merge_moments(overlapping_bins)), update_state)[0]
    )


def _build_state(
    low: Column,
    high: Column,
    count: Column,
    mean: Column,
    converged: Column,
    round_over: Column,
) -> Column:
    fields = {
        "low": low,
        "high": high,
        "count": count,
        "mean": mean,
        "settled": converged,
        "round_over": round_over,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _build_moments(
    minimum: Column,
    maximum: Column,
    scale: Column,
    count: Column,
    mean: Column,
    m2: Column,
) -> Column:
    """Build a moments struct.

    ``mean`` is in units of ``scale``, and ``m2`` (the sum of squared deviations) is in units of ``scale`` squared.
    """
    fields = {
        "lowest": minimum,
        "highest": maximum,
        "scale": scale,
        "count": count,
        "mean": mean,
        "squares": m2,
    }
    return F.struct(
        *(field.cast("double").alias(name) for name, field in fields.items())
    )


def _merge_moments(partial_moments: Column) -> Column:
    """Merge an array of moments structs, using an update that is numerically stable with extreme outliers."""

    def merge_pair(left: Column, right: Column) -> Column:
        scale = F.greatest(left["scale"], right["scale"])
        count = left["count"] + right["count"]
        left_factor = left["scale"] / scale
        right_factor = right["scale"] / scale
        right_weight = right["count"] / count
        delta = right["mean"] * right_factor - left["mean"] * left_factor
        m2_within = (
            left["squares"] * left_factor * left_factor
            + right["squares"] * right_factor * right_factor
        )
        minimum = F.least(left["lowest"], right["lowest"])
        maximum = F.greatest(left["highest"], right["highest"])
        mean = left["mean"] * left_factor + delta * right_weight
        m2_between = left["count"] * right_weight * delta * delta
        return _build_moments(
            minimum, maximum, scale, count, mean, m2_within + m2_between
        )

    return F.aggregate(
        partial_moments,
        _build_moments(F.lit(None), F.lit(None), *[F.lit(0)] * 4),
        merge_pair,
    )
