"""k-means clustering of sets, with the centroids stored in a DataFrame.

Each set is a unit vector with equal weight on each of its items. Spark MLlib's k-means would hold
k dense vectors in one process, with one dimension per distinct item, and the item count is unbounded.
Here each iteration is a few joins and aggregations, and the driver collects only two numbers per cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import Lookup
from quotemill.workspace import materialize, materialize_and_measure, release

# Reassign a set only if another centroid is closer by more than floating-point noise.
_MIN_GAIN = 1e-12


def cluster_sets(
    memberships: DataFrame,
    owner_cols: Sequence[str],
    item_col: str,
    k: int,
    tolerance: float = 0.02,
    max_passes: int = 200,
) -> DataFrame:
    """Return each owner with its set ``size`` and assigned ``cluster``, from 0 to ``k - 1``.

    ``memberships`` has one row per owner and item. On convergence, at most a ``tolerance`` fraction of the
    owners are closer to another centroid, and no cluster is empty while another has multiple owners.
    """
    if k < 1:
        raise ValueError("there must be at least one cluster")
    memberships = materialize(memberships)
    items = Lookup.of(memberships.select(item_col).distinct(), [item_col])
    owners = Lookup.of(
        memberships.groupBy(*owner_cols).agg(F.count("*").alias("size")), owner_cols
    )
    current_distance = F.get("distances", F.col("cluster"))
    min_distance = F.array_min("distances")
    should_reassign = min_distance < current_distance - _MIN_GAIN

    scored = owners.table
    cluster = F.pmod(F.xxhash64(*owner_cols), F.lit(k))
    to_release = []
    for _ in range(max_passes):
        assignments = scored.select(
            *owner_cols, "size", cluster.cast("int").alias("cluster")
        )
        dot_products_df, distances, cluster_sizes = _compute_centroid_distances(
            _with_dot_products(assignments, memberships, owners, items, k), k
        )
        release(*to_release)
        scored = dot_products_df.withColumn("distances", distances)
        to_release = [dot_products_df]
        if 0 in cluster_sizes and max(cluster_sizes) > 1:
            cluster = _fill_empty_cluster(scored, owner_cols, cluster_sizes)
        elif scored.filter(should_reassign).count() > tolerance * owners.row_count:
            cluster = F.when(
                should_reassign, F.array_position("distances", min_distance) - 1
            ).otherwise(F.col("cluster"))
        else:
            return scored.select(*owner_cols, "size", "cluster")
    raise ArithmeticError(f"the clusters did not settle within {max_passes} passes")


def _with_dot_products(
    assignments: DataFrame,
    memberships: DataFrame,
    owners: Lookup,
    items: Lookup,
    k: int,
) -> DataFrame:
    """Add ``dots``, the dot products of the owner's vector with each cluster's vector sum."""
    item_weight = 1 / F.sqrt("size")
    sums = {
        f"sum_{index}": F.sum(
            F.when(F.col("cluster") == index, item_weight).otherwise(0.0)
        )
        for index in range(k)
    }
    labelled = owners.with_values(assignments).join(memberships)
    per_item = items.with_values(
        labelled.groupBy(*items.on).agg(
            *(total.alias(name) for name, total in sums.items())
        )
    )
    per_owner = (
        per_item.join(memberships)
        .groupBy(*owners.on)
        .agg(*(F.sum(name).alias(name) for name in sums))
    )
    dot_products = F.array(*(F.col(name) * item_weight for name in sums))
    return assignments.join(per_owner, owners.on).select(
        *assignments.columns, dot_products.alias("dots")
    )


def _compute_centroid_distances(
    dot_products_df: DataFrame, k: int
) -> tuple[DataFrame, Column, list[int]]:
    """Return the materialized input, a column of squared distances to all centroids, and the cluster sizes.

    With ``S`` the sum of a cluster's n vectors, the squared distance from a unit vector ``x`` to the centroid
    is ``1 - 2 x.S / n + S.S / n**2``, where ``S.S`` is the sum of ``x.S`` over the cluster's members.
    """
    dot_products = [F.col("dots")[index] for index in range(k)]
    member_dot_products = [
        F.when(F.col("cluster") == index, dot) for index, dot in enumerate(dot_products)
    ]
    materialized, metrics = materialize_and_measure(
        dot_products_df,
        **{
            f"members_{index}": F.count(dot)
            for index, dot in enumerate(member_dot_products)
        },
        **{
            f"square_{index}": F.sum(dot)
            for index, dot in enumerate(member_dot_products)
        },
    )
    cluster_sizes = [metrics[f"members_{index}"] for index in range(k)]
    distances = [
        (
            (1 + metrics[f"square_{index}"] / count**2)
            - (2 / count) * dot_products[index]
            if count
            else F.lit(math.inf)
        )
        for index, count in enumerate(cluster_sizes)
    ]
    return materialized, F.array(*distances), cluster_sizes


def _fill_empty_cluster(
    scored: DataFrame, owner_cols: Sequence[str], cluster_sizes: list[int]
) -> Column:
    """Reassign the owner farthest from its centroid to an empty cluster, never taking from a singleton cluster."""
    donor_clusters = [index for index, count in enumerate(cluster_sizes) if count > 1]
    farthest_owner = (
        scored.filter(F.col("cluster").isin(donor_clusters))
        .orderBy(F.get("distances", F.col("cluster")).desc(), *owner_cols)
        .select(F.struct(*owner_cols))
        .limit(1)
    )
    return F.when(
        F.struct(*owner_cols) == farthest_owner.scalar(), cluster_sizes.index(0)
    ).otherwise(F.col("cluster"))
