"""Approximate k-nearest-neighbour self-join for low-dimensional points.

Points are sorted along several randomly rotated and shifted Z-order curves, and each is compared
with a few hundred nearby points on each curve. Neighbours that are far apart on one curve are
likely to be close on another. The work per point is constant, and range partitioning keeps tasks
balanced even when many points coincide. See Zhang, Li and Jestes, "Efficient Parallel kNN Joins for
Large Data in MapReduce" (EDBT 2012).
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.kernels import ZOrderCurves, nearest_in_runs, place_on_curves
from tonearm.session import get_shuffle_partitions
from tonearm.workspace import materialize

_MIN_TASK_ROWS = 10_000


def nearest_neighbours(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    k: int,
    curves: int = 7,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` neighbours (``other``) per key, with exact Euclidean ``distance`` and ``rank``.

    Keys must be unique and coordinates finite. In seven dimensions, the default number of curves
    gives about 97% recall on uniform data and higher recall on clustered data.
    """
    points = materialize(df.select(F.col(key_col).alias("id"), *feature_cols), "points")
    num_points, *quantiles = points.select(
        F.count("*"),
        *(F.percentile_approx(name, [0.01, 0.5, 0.99], 200) for name in feature_cols),
    ).first()
    z_curves = _random_curves(
        np.array([values or [0, 0, 0] for values in quantiles]), curves, seed
    )
    num_partitions = min(
        num_points * curves // _MIN_TASK_ROWS + 1,
        get_shuffle_partitions(df.sparkSession),
    )

    add_sort_keys = partial(place_on_curves, curves=z_curves)
    padding_points = points.orderBy("id").limit(k + 1).toArrow()
    find_candidates = partial(
        nearest_in_runs, curves=z_curves, spare=padding_points, k=k
    )
    id_type = points.schema["id"].dataType.simpleString()
    candidates = (
        points.mapInArrow(
            add_sort_keys, f"{points.schema.toDDL()}, curve int, position binary"
        )
        .repartitionByRange(num_partitions, "position", "id")
        .sortWithinPartitions("position", "id")
        .drop("position")
        .mapInArrow(
            find_candidates,
            f"id {id_type}, near array<struct<distance: double, other: {id_type}>>",
        )
    )

    # A point has at most k candidates from each curve.
    nearest = F.slice(
        F.array_distinct(F.sort_array(F.flatten(F.collect_list("near")))), 1, k
    )
    neighbour_lists = (
        candidates.repartition("id").groupBy("id").agg(nearest.alias("nearest"))
    )
    return neighbour_lists.select("id", F.posexplode("nearest")).select(
        F.col("id").alias(key_col),
        (F.col("pos") + 1).alias("rank"),
        "col.other",
        "col.distance",
    )


def _random_curves(quantiles: np.ndarray, num_curves: int, seed: int) -> ZOrderCurves:
    """Generate random curves, scaled so that all but outliers lie well inside the unit cube."""
    low, centre, high = quantiles.T
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(rng.normal(size=(num_curves, len(centre), len(centre))))[0]
    scaled_rotations = rotations / (4 * (np.linalg.norm(high - low) or 1.0))
    return ZOrderCurves(
        scaled_rotations,
        rng.uniform(0.25, 0.75, (num_curves, len(centre))) - centre @ scaled_rotations,
    )
