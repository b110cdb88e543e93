"""NumPy kernels that run on a single partition."""

import sys
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_SHARE = 200
_CELL_ROWS = 320
_BITS_PER_AXIS = 24


def local_roots(batches: Iterator[pd.DataFrame], seed: int) -> Iterator[pd.DataFrame]:
    """Label each node with the ``root`` of its component within a bounded chunk of edges.

    The root is the node with the lowest hash, so all chunks prefer the same nodes as roots.
    """
    for chunk in batched(batches, _BATCHES_PER_SHARE):
        yield _roots(pd.concat(chunk)[["node", "other"]].to_numpy(), seed)


def _roots(edges: np.ndarray, seed: int) -> pd.DataFrame:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    endpoints = np.argsort(hash_order)[endpoints].reshape(-1, 2)
    parent = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pd.DataFrame({"node": nodes[hash_order], "root": nodes[hash_order][parent]})


class ZOrderCurves(NamedTuple):
    """Z-order curves, where curve ``i`` maps to the unit cube by ``point @ turns[i] + shifts[i]``."""

    turns: np.ndarray
    shifts: np.ndarray


def place_on_curves(
    batches: Iterator[pa.RecordBatch], curves: ZOrderCurves
) -> Iterator[pa.RecordBatch]:
    """Emit each point once per ``curve``, with a binary (curve, Z-value) sort key in ``position``."""
    for batch in batches:
        points = _to_coordinate_matrix(batch)
        for curve_id, (rotation, shift) in enumerate(zip(*curves)):
            quantised = (
                np.clip(points @ rotation + shift, 0, 1) * (2**32 - 1)
            ).astype(">u4", order="C")
            bits = np.unpackbits(
                quantised[..., None].view(np.uint8), axis=2, count=_BITS_PER_AXIS
            )
            interleaved = np.packbits(
                bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1
            )
            keys = np.insert(interleaved, 0, curve_id, axis=1)
            positions = pa.array(
                keys.view(f"S{keys.shape[1]}").ravel(), pa.binary(keys.shape[1])
            )
            with_curve = batch.append_column(
                "curve", pa.repeat(np.int32(curve_id), len(points))
            )
            yield with_curve.append_column("position", positions.cast(pa.binary()))


def nearest_in_runs(
    batches: Iterator[pa.RecordBatch], curves: ZOrderCurves, spare: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Find each point's ``k`` nearest neighbours within a small cell of its run.

    A run is the sequence of points in one batch that belong to the same curve. Runs that are too
    short to provide ``k`` neighbours are padded with the ``spare`` points.
    """
    for batch in batches:
        for curve_id in pc.unique(batch["curve"]).to_pylist():
            run = pa.table(
                batch.filter(pc.equal(batch["curve"], curve_id))
            ).drop_columns("curve")
            if len(run) <= k:
                padding = spare.filter(pc.invert(pc.is_in(spare["id"], run["id"])))
                run = pa.concat_tables([run, padding.cast(run.schema)])
            if len(run) > 1:
                yield _nearest_in_run(run, curves.turns[curve_id], min(k, len(run) - 1))


def _nearest_in_run(run: pa.Table, rotation: np.ndarray, k: int) -> pa.RecordBatch:
    ids = run["id"].combine_chunks()
    points = _to_coordinate_matrix(run)
    nearest = np.empty((len(run), k), dtype=np.int64)
    for indices in _cells(
        points @ rotation, np.arange(len(run)), max(_CELL_ROWS, 4 * k)
    ):
        centred = points[indices] - np.median(points[indices], axis=0)
        partial_sq_distances = (centred**2).sum(axis=1) - 2 * centred @ centred.T
        np.fill_diagonal(partial_sq_distances, np.inf)
        for rank in range(k):
            closest = partial_sq_distances.argmin(axis=1)
            nearest[indices, rank] = indices[closest]
            partial_sq_distances[np.arange(len(indices)), closest] = np.inf
    distances = np.linalg.norm(points[nearest] - points[:, None], axis=2).ravel()
    neighbour_ids = ids.take(nearest.ravel())
    pairs = pa.StructArray.from_arrays(
        [distances, neighbour_ids], ["distance", "other"]
    )
    neighbour_lists = pa.ListArray.from_arrays(
        np.arange(len(run) + 1, dtype=np.int32) * k, pairs
    )
    return pa.record_batch({"id": ids, "near": neighbour_lists})


def _to_coordinate_matrix(points: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack(points.drop_columns("id").columns).astype(np.float64)


def _cells(
    points: np.ndarray, indices: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Recursively bisect on the highest-variance dimension into cells of at most ``max_rows``."""
    if len(indices) <= max_rows:
        yield indices
        return
    split_values = points[indices, points[indices].var(axis=0).argmax()]
    for half in np.array_split(indices[np.argsort(split_values, kind="stable")], 2):
        yield from _cells(points, half, max_rows)
