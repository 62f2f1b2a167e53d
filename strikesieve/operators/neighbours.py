"""Exact k-nearest-neighbour (kNN) search in low dimensions, without a cross join.

A k-d tree partitions the space into cells with roughly equal point counts. A point's neighbours within its own cell
give an upper bound on its search radius. Only the cells within that radius are searched, and the results are merged.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize, get_parallelism
from strikesieve.operators.joins import skew_aware_join

_POINTS_PER_CELL = 100_000
_SAMPLES_PER_CELL = 64
# At this many cells, the sample used to build the k-d tree has about four million points.
_MAX_CELLS = 65_536
# Within a task, switch to brute-force search at or below this many points.
_LEAF_SIZE = 128


def nearest_neighbours(
    points_df: DataFrame, key: str, coord_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each point's k nearest neighbours as `key`, `place` (1-based rank), `peer` and Euclidean `distance`.

    `key` must be a unique string column and `coord_cols` finite doubles. Points with identical coordinates are queried
    once, and only k + 1 of them are kept as candidates, since no result can need more.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy(*coord_cols).orderBy(key))
    ranked_df = points_df.select(
        F.col(key).alias("peer"), *coord_cols, duplicate_rank.alias("copy_no")
    )
    candidates_df = materialize(ranked_df.where(f"copy_no <= {k + 1}"))

    closest = F.slice(
        F.sort_array(F.collect_list(F.struct("distance", "peer"))), 1, k + 1
    )
    nearest_df = (
        _find_nearest_per_cell(candidates_df, list(coord_cols), k + 1)
        .groupBy(*coord_cols)
        .agg(closest.alias("nearest"))
    )
    neighbours_expr = f"posexplode(slice(filter(nearest, other -> other.peer != {key}), 1, {k})) AS (place, other)"
    neighbours_df = skew_aware_join(points_df, nearest_df, coord_cols).selectExpr(
        key, neighbours_expr
    )
    return neighbours_df.selectExpr(
        key, "place + 1L AS place", "other.peer", "other.distance"
    )


def _find_nearest_per_cell(
    candidates_df: DataFrame, coord_cols: list[str], k: int
) -> DataFrame:
    """Return each distinct point's k nearest candidates in every cell that may contain one of its global k nearest."""
    n_candidates = max(candidates_df.count(), 1)
    n_cells = min(
        max(
            get_parallelism(candidates_df.sparkSession),
            math.ceil(n_candidates / _POINTS_PER_CELL),
        ),
        _MAX_CELLS,
    )
    sample_df = candidates_df.select(*coord_cols).sample(
        min(1.0, n_cells * _SAMPLES_PER_CELL / n_candidates), seed=0
    )
    tree = _build_kd_tree(sample_df.toArrow().to_pandas().to_numpy(float), count())

    def assign_cells_within_radius(
        pdf: pd.DataFrame, radii: np.ndarray
    ) -> Iterator[pd.DataFrame]:
        for cell_id, row_idx in _find_cells_within_radius(
            tree, pdf[coord_cols].to_numpy(), radii, np.arange(len(pdf))
        ):
            yield pdf.iloc[row_idx].assign(cell=cell_id)

    def assign_containing_cells(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from assign_cells_within_radius(batch, np.zeros(len(batch)))

    def route_queries_to_cells(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        queries_pdf = cell_pdf.loc[cell_pdf["copy_no"] == 1, coord_cols]
        distances, _ = _knn_search(
            cell_pdf[coord_cols].to_numpy(), queries_pdf.to_numpy(), k
        )
        return pd.concat(assign_cells_within_radius(queries_pdf, distances[:, -1]))

    def search_cell(queries_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        distances, indices = _knn_search(
            cell_pdf[coord_cols].to_numpy(), queries_pdf[coord_cols].to_numpy(), k
        )
        query_idx, ranks = np.nonzero(np.isfinite(distances))
        neighbour_keys = cell_pdf["peer"].to_numpy()[indices[query_idx, ranks]]
        return queries_pdf.iloc[query_idx][coord_cols].assign(
            peer=neighbour_keys, distance=distances[query_idx, ranks]
        )

    def group_by_cell(df: DataFrame):
        # Set the partition count explicitly, because a cell takes far more compute than its size in bytes suggests.
        return df.repartition(n_cells, "cell").groupBy("cell")

    coord_schema = ", ".join(f"{name} double" for name in coord_cols)
    candidates_by_cell = group_by_cell(
        candidates_df.mapInPandas(
            assign_containing_cells,
            f"peer string, {coord_schema}, copy_no int, cell int",
        )
    )
    queries_by_cell = group_by_cell(
        candidates_by_cell.applyInPandas(
            route_queries_to_cells, f"{coord_schema}, cell int"
        )
    )
    return queries_by_cell.cogroup(candidates_by_cell).applyInPandas(
        search_cell, f"{coord_schema}, peer string, distance double"
    )


@dataclass(frozen=True)
class _Cut:
    """A k-d tree node that splits at `value` on `axis`. Each child is another node or a leaf cell id."""

    axis: int
    value: float
    low: "_Cut | int"
    high: "_Cut | int"


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the (axis, value) split with the best balance weighted by spread, or None if all points are equal."""
    second_largest = np.where(points < points.max(axis=0), points, -np.inf).max(axis=0)
    split_values = np.minimum(np.median(points, axis=0), second_largest)
    low_fraction = (points <= split_values).mean(axis=0)
    scores = np.minimum(low_fraction, 1 - low_fraction) * points.std(axis=0)
    axis = int(scores.argmax())
    return (axis, float(split_values[axis])) if scores[axis] > 0 else None


def _build_kd_tree(sample: np.ndarray, cell_ids: Iterator[int]) -> _Cut | int:
    split = _find_best_split(sample) if len(sample) > 1.5 * _SAMPLES_PER_CELL else None
    if split is None:
        return next(cell_ids)
    axis, value = split
    is_low = sample[:, axis] <= value
    return _Cut(
        axis,
        value,
        _build_kd_tree(sample[is_low], cell_ids),
        _build_kd_tree(sample[~is_low], cell_ids),
    )


def _find_cells_within_radius(
    node: _Cut | int, points: np.ndarray, radii: np.ndarray, row_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell id with the subset of `row_idx` whose search radius reaches that cell."""
    if not len(row_idx):
        return
    if isinstance(node, int):
        yield node, row_idx
        return
    offsets = points[row_idx, node.axis] - node.value
    yield from _find_cells_within_radius(
        node.low, points, radii, row_idx[offsets <= radii[row_idx]]
    )
    yield from _find_cells_within_radius(
        node.high, points, radii, row_idx[offsets > -radii[row_idx]]
    )


def _knn_search(
    points: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending distances and indices of each query's k nearest points. Missing distances are infinite."""
    sq_distances = np.full((len(queries), k), np.inf)
    indices = np.zeros((len(queries), k), int)

    def update_top_k(point_idx: np.ndarray, query_idx: np.ndarray) -> None:
        merged_sq_distances = np.hstack(
            [
                sq_distances[query_idx],
                ((queries[query_idx, None] - points[point_idx]) ** 2).sum(axis=2),
            ]
        )
        merged_indices = np.hstack(
            [
                indices[query_idx],
                np.broadcast_to(point_idx, (len(query_idx), len(point_idx))),
            ]
        )
        top_k = merged_sq_distances.argsort(axis=1)[:, :k]
        sq_distances[query_idx], indices[query_idx] = np.take_along_axis(
            merged_sq_distances, top_k, 1
        ), np.take_along_axis(merged_indices, top_k, 1)

    def search_node(point_idx: np.ndarray, query_idx: np.ndarray) -> None:
        """Split the points recursively. Each query searches its own side first and prunes distant bounding boxes."""
        node_points = points[point_idx]
        bbox_offsets = queries[query_idx] - queries[query_idx].clip(
            node_points.min(axis=0), node_points.max(axis=0)
        )
        query_idx = query_idx[
            (bbox_offsets**2).sum(axis=1) < sq_distances[query_idx, -1]
        ]
        is_leaf = (
            len(point_idx) <= _LEAF_SIZE
            or len(query_idx) * len(point_idx) <= _LEAF_SIZE**2
        )
        split = None if is_leaf else _find_best_split(node_points)
        if split is None:
            update_top_k(point_idx, query_idx)
            return
        axis, value = split
        is_low_point = node_points[:, axis] <= value
        is_low_query = queries[query_idx, axis] <= value
        search_node(point_idx[is_low_point], query_idx[is_low_query])
        search_node(point_idx[~is_low_point], query_idx)
        search_node(point_idx[is_low_point], query_idx[~is_low_query])

    if len(points):
        search_node(np.arange(len(points)), np.arange(len(queries)))
    return np.sqrt(sq_distances), indices
