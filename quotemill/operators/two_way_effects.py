"""Fit the row effects of a sparse two-way table using the conjugate gradient method on DataFrames.

The objective is to minimise ``sum((value - a[row] - b[column]) ** 2) + sum(a[row] ** 2)``. For fixed row
effects each ``b`` is a simple mean, and substituting it gives ``(I + L) a = r``, where ``L`` is a graph
Laplacian. The rows of the inverse of ``I + L`` are non-negative and sum to one, so no effect's error exceeds
the maximum absolute residual. The stopping criterion therefore guarantees the error bound.

The solver is the variant of Chronopoulos and Gear (1989), which needs one matrix-vector product and one
reduction per iteration. All vectors stay in DataFrames; the ``*_image`` columns hold matrix-vector products.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup
from quotemill.workspace import materialize, materialize_and_measure, release


def fit_row_effects(
    cells: DataFrame,
    row_key: Sequence[str],
    column_key: str,
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Return each row's ``cell_count`` and fitted ``effect``, within ``tolerance`` of the optimum.

    ``cells`` has one ``value`` per observed combination of ``row_key`` and ``column_key``.
    """
    cells = materialize(cells)
    column_lookup = Lookup.of(
        cells.groupBy(column_key).agg(
            F.avg("value").alias("mean"), F.count("*").alias("size")
        ),
        [column_key],
    )
    row_lookup = Lookup.of(_init_state(column_lookup.join(cells), row_key), row_key)
    state = row_lookup.table
    previous_norm = None
    step_size = None
    to_release = []
    for _ in range(max_steps):
        state, metrics = materialize_and_measure(
            _with_matrix_product(state, cells, row_lookup, column_lookup),
            worst=F.max(F.abs("residual")),
            norm=F.sum(F.col("residual") * F.col("guess")),
            curvature=F.sum(F.col("guess_image") * F.col("guess")),
        )
        release(*to_release)
        to_release = [state]
        if (metrics["worst"] or 0.0) <= tolerance:
            return state.select(*row_key, "cell_count", "effect")
        momentum = metrics["norm"] / previous_norm if previous_norm else 0.0
        correction = momentum * metrics["norm"] / step_size if step_size else 0.0
        previous_norm = metrics["norm"]
        step_size = metrics["norm"] / (metrics["curvature"] - correction)
        state = _update_state(state, step_size, momentum)
    raise ArithmeticError(f"the effects did not settle within {max_steps} steps")


def _init_state(cells_with_means: DataFrame, row_key: Sequence[str]) -> DataFrame:
    return cells_with_means.groupBy(*row_key).agg(
        F.count("*").alias("cell_count"),
        (1 + F.sum(1 - 1 / F.col("size"))).alias("diagonal"),
        F.sum(F.col("value") - F.col("mean")).alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_image")
        ),
    )


def _with_matrix_product(
    state: DataFrame, cells: DataFrame, row_lookup: Lookup, column_lookup: Lookup
) -> DataFrame:
    """Set ``guess`` to the preconditioned residual and ``guess_image`` to its matrix-vector product."""
    state = state.withColumn("guess", F.col("residual") / F.col("diagonal"))
    preconditioned_residuals = row_lookup.with_values(
        state.select(*row_lookup.on, "guess")
    )
    column_means = column_lookup.with_values(
        preconditioned_residuals.join(cells)
        .groupBy(*column_lookup.on)
        .agg(F.avg("guess").alias("mean"))
    )
    column_mean_sums = (
        column_means.join(cells)
        .groupBy(*row_lookup.on)
        .agg(F.sum("mean").alias("pull"))
    )
    matrix_product = (1 + F.col("cell_count")) * F.col("guess") - F.col("pull")
    return (
        state.join(column_mean_sums, row_lookup.on)
        .withColumn("guess_image", matrix_product)
        .drop("pull")
    )


def _update_state(state: DataFrame, step_size: float, momentum: float) -> DataFrame:
    direction = F.col("guess") + momentum * F.col("direction")
    matrix_product = F.col("guess_image") + momentum * F.col("direction_image")
    return state.withColumns(
        {
            "direction": direction,
            "direction_image": matrix_product,
            "effect": F.col("effect") + step_size * direction,
            "residual": F.col("residual") - step_size * matrix_product,
        }
    )
