"""Detect near-duplicate vectors with random projection LSH and sorted-neighbourhood passes.

Each pass sorts the vectors by a key made of the signs of 63 random projections. Similar vectors tend to share a long
key prefix, so each vector is compared with a window of following vectors and with the rest of its run (the vectors
with the same prefix). Verified pairs from all passes are merged into connected components. Runs that are too long, as
in dense regions, or that touch a partition boundary are deferred to a tiled comparison that only looks for edges
between different components. This covers every pair that shares a prefix. The edges within each component are then
counted exactly.

The passes shuffle int8-quantized codes instead of full vectors. The angular error of quantization is bounded, so the
codes are enough to accept or reject almost every pair. Full vectors are joined back only for pairs too close to the
threshold and for deferred runs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, pairwise
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.llm.arrays import (
    to_list_array,
    to_string_array,
    sizes_to_offsets,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    run_offsets,
    sorted_unique,
)
from strikesieve.llm.batches import (
    ColumnBatch,
    map_batches,
    map_groups,
    numbers,
    with_computed_columns,
)
from strikesieve.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_roots,
    with_component,
)
from strikesieve.llm.tiles import iter_tile_sides, tiled
from strikesieve.operators.execution import materialize, get_parallelism
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.scratch import ScratchSpace

_KEY_BITS = 63
# Windows are truncated at partition boundaries, so give each task enough rows to make that rare.
_WINDOWS_PER_TASK = 32
# A sample of this size approximates a cluster's centroid well. Correctness does not depend on the centroid chosen.
_CENTROID_SAMPLE_SIZE = 32
# Each job that processes deferred runs shuffles as many vectors as the table has, or this many if that is larger.
_LEAST_JOB_VECTORS = 2**20
_IS_VALID_VECTOR = (
    "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class RandomProjectionLSH:
    """Cosine similarity threshold and search parameters for near-duplicate detection.

    The number of passes is chosen so that a pair at exactly `cosine` is found with probability `recall`, regardless of
    the data distribution; more similar pairs have higher recall. `passes_per_job` copies of the quantized codes are on
    disk at a time.
    """

    cosine: float = 0.95
    window: int = 128
    recall: float = 0.999
    seed: int = 0
    passes_per_job: int = 3
    block_vectors: int = 1024

    def __post_init__(self):
        if not (0 < self.cosine < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "cosine and recall must lie between 0 and 1, and the window must be positive"
            )

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the prefix length that puts about `window` uniformly distributed vectors in each run."""
        return ceil(log2(2 + n_vectors / self.window))

    def n_passes(self, n_vectors: int) -> int:
        """Return the passes needed to reach `recall`. A pair's prefix collision probability depends only on its angle."""
        collision_prob = (1 - acos(self.cosine) / pi) ** self.prefix_bits(n_vectors)
        return ceil(log(1 - self.recall) / log(1 - collision_prob))

    def keys(self, passes: tuple[int, ...], codes: pa.BinaryArray) -> ColumnBatch:
        values, offsets = flatten_bytes(codes)
        keys = np.zeros((len(codes), len(passes)), np.int64)
        lengths = np.diff(offsets)
        for length in set(lengths.tolist()):
            rows = np.flatnonzero(lengths == length)
            matrix = _to_scaled_matrix(values.view(np.int8), offsets, rows)
            for column, pass_id in enumerate(passes):
                hyperplanes = np.random.default_rng(
                    [self.seed, pass_id]
                ).standard_normal((length, _KEY_BITS))
                keys[rows, column] = (matrix @ hyperplanes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return [to_list_array(keys.ravel(), np.arange(len(codes) + 1) * len(passes))]

    def neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Yield spanning edges for the definite matches in the windows of a sorted partition.

        Nodes in a window's borderline pairs are emitted with a `tile` id for exact verification instead of an `other`
        node. Nodes in a deferred run are emitted with their `run` id.
        """
        carryover = []
        for batch, is_deferred in self._whole_runs(batches):
            block = pa.concat_batches([*carryover, batch])
            nodes, roots, tiles = block["node"].to_numpy(), np.arange(len(block)), []
            run_bounds = len(block) - len(batch) + run_offsets(batch["run"].to_numpy())
            run_ends = np.pad(
                np.repeat(run_bounds[1:], np.diff(run_bounds)) * ~is_deferred,
                (run_bounds[0], 0),
            )
            for left, right, is_definite in self._close_pairs(block["code"], run_ends):
                roots = union_roots(roots, left[is_definite], right[is_definite])
                if (unmerged := roots[left] != roots[right]).any():
                    tiles.append(
                        sorted_unique(
                            nodes[np.concatenate([left[unmerged], right[unmerged]])]
                        )
                    )
            non_roots = np.flatnonzero(nodes != nodes[roots])
            yield nodes[non_roots], nodes[roots[non_roots]], pa.nulls(
                len(non_roots)
            ), pa.nulls(len(non_roots))
            if tiles:
                tile_ids = np.repeat(
                    [xxhash.xxh3_64_intdigest(tile) >> 1 for tile in tiles],
                    list(map(len, tiles)),
                )
                yield np.concatenate(tiles), pa.nulls(
                    len(tile_ids)
                ), tile_ids, pa.nulls(len(tile_ids))
            if len(deferred := batch.filter(is_deferred)):
                yield deferred["node"], pa.nulls(len(deferred)), pa.nulls(
                    len(deferred)
                ), deferred["run"]
            carryover = [block[-self.window :]]

    def _whole_runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Rebatch rows so that only deferred runs span batches, yielding each batch with a mask of its deferred rows.

        A run is deferred if it has more than `block_vectors` rows, or if it is the first or last in the partition and
        so may continue in another one.
        """
        buffered, open_run = [], None
        for batch in batches:
            block = pa.concat_batches([*buffered, batch])
            run_ids = block["run"].to_numpy()
            sizes = np.diff(run_offsets(run_ids))
            open_run = run_ids[0] if open_run is None else open_run
            is_deferred = np.repeat(sizes > self.block_vectors, sizes) | (
                run_ids == open_run
            )
            if is_deferred[-1]:
                buffered, open_run = [], run_ids[-1]
                yield block, is_deferred
            else:
                end = len(block) - int(sizes[-1])
                buffered = [block[end:]]
                if end:
                    yield block[:end], is_deferred[:end]
        yield from ((block, np.ones(len(block), bool)) for block in buffered)

    def _close_pairs(
        self, codes: pa.BinaryArray, run_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each window's candidate row pairs, with a mask of those whose codes guarantee a match.

        Each window is compared with itself, the next window, and any further rows up to its largest `run_ends` value.
        """
        (values, offsets), max_angle = flatten_bytes(codes), acos(self.cosine)
        for group_start, group_end in pairwise(run_offsets(np.diff(offsets)).tolist()):
            for start in range(group_start, group_end, self.window):
                end = min(
                    max(
                        start + 2 * self.window,
                        run_ends[start : start + self.window].max(),
                    ),
                    group_end,
                )
                matrix = (
                    values[offsets[start] : offsets[end]]
                    .view(np.int8)
                    .reshape(end - start, -1)
                    .astype(np.float64)
                )
                norms = np.sqrt(np.vecdot(matrix, matrix))
                unit_vectors = matrix / norms[:, None]
                angle_errors = _quantization_angle_bounds(norms, matrix.shape[1])
                cosines = unit_vectors[: self.window] @ unit_vectors.T
                left, right = np.divmod(
                    np.flatnonzero(
                        cosines >= cos(min(pi, max_angle + 2 * angle_errors.max()))
                    ),
                    end - start,
                )
                left, right = left[left < right], right[left < right]
                excess_angle = np.arccos(cosines[left, right].clip(-1, 1)) - max_angle
                tolerance = angle_errors[left] + angle_errors[right]
                is_candidate = excess_angle <= tolerance
                yield start + left[is_candidate], start + right[is_candidate], (
                    excess_angle < -tolerance
                )[is_candidate]

    def confirm(self, block: pa.RecordBatch) -> ColumnBatch:
        """Return spanning edges for the pairs within each tile whose exact cosine similarity meets the threshold."""
        tile_ids, nodes = numbers(block, "tile", "node")
        (values, offsets), roots = flatten_lists(block["vector"]), np.arange(len(block))
        for start, end in pairwise(run_offsets(tile_ids).tolist()):
            matrix = _to_scaled_matrix(values, offsets, np.arange(start, end))
            is_match = _cosine_similarities(matrix, matrix) >= self.cosine
            roots[start:end] = start + union_roots(
                np.arange(end - start), *np.nonzero(np.triu(is_match, 1))
            )
        is_non_root = nodes != nodes[roots]
        return nodes[is_non_root], nodes[roots[is_non_root]]

    def bridges(self, block: pa.RecordBatch) -> ColumnBatch:
        """Return edges between components that match across the two sides of a tile, by exact cosine similarity."""
        components, (values, offsets) = block["component"].to_numpy(), flatten_lists(
            block["vector"]
        )
        labels, label_indices = np.unique_inverse(components)
        roots = np.arange(len(labels))
        for left, right in iter_tile_sides(block):
            is_match = (
                _cosine_similarities(
                    _to_scaled_matrix(values, offsets, left),
                    _to_scaled_matrix(values, offsets, right),
                )
                >= self.cosine
            )
            left_matches, right_matches = np.nonzero(is_match)
            roots = union_roots(
                roots,
                label_indices[left[left_matches]],
                label_indices[right[right_matches]],
            )
        is_non_root = labels != labels[roots]
        return labels[is_non_root], labels[roots[is_non_root]]

    def count_links(self, block: pa.RecordBatch) -> ColumnBatch:
        """Count each row's matching vectors on the opposite side of its tile."""
        nodes, copies = numbers(block, "node", "copies")
        values, offsets = flatten_lists(block["vector"])
        counts = np.zeros(len(block), np.int64)
        for left, right in iter_tile_sides(block):
            is_match = (
                _cosine_similarities(
                    _to_scaled_matrix(values, offsets, left),
                    _to_scaled_matrix(values, offsets, right),
                )
                >= self.cosine
            )
            is_match = np.triu(is_match, 1) if left is right else is_match
            counts[left] += is_match @ copies[right]
            counts[right] += copies[left] @ is_match
        return nodes[counts > 0], counts[counts > 0]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    lsh: RandomProjectionLSH = RandomProjectionLSH(),
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, `n_links`, `component_id` (the smallest id in its component) and `kept`.

    Cosine similarity is computed in double precision. Vectors that are null, empty or all zero, or that contain a null
    or non-finite value, match nothing, and vectors of different lengths never match. Duplicate rows count as separate
    vectors. `component_id` is null only if every id in the component is null. Other columns are ignored, and empty
    input produces no rows.
    """
    df = embeddings.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    df = df.withColumn(
        "digest",
        F.expr(f"if({_IS_VALID_VECTOR}, unhex(sha2(string(vector), 256)), NULL)"),
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        aggregates = (
            F.first("vector").alias("vector"),
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        distinct_df = df.dropna(subset="digest").groupBy("digest").agg(*aggregates)
        quantized_df = with_computed_columns(
            distinct_df, ["vector"], _quantize_vectors, "code binary"
        )
        vectors = scratch.table(
            quantized_df.withColumn("node", F.monotonically_increasing_id())
        )
        components = _find_components(vectors, lsh, scratch)

        linked_df = scratch.table(
            _filter_linked_vectors(with_component(vectors, components))
        )
        members = scratch.table(_flag_near_centroid(linked_df, lsh))
        edge_counts_df = members.join(_count_edges(members, lsh), "node").select(
            "digest", "component_id", "n_links"
        )
        result_df = skew_aware_join(
            df.drop("vector"), edge_counts_df, ["digest"], "left"
        )
        component_id = F.coalesce("component_id", "id").cast("long")
        return materialize(
            result_df.select(
                F.col("id").alias(id_column),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                F.col("id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _find_components(
    vectors: DataFrame, lsh: RandomProjectionLSH, scratch: ScratchSpace
) -> DataFrame:
    """Compute connected components from the window edges of all passes, then merge in edges from deferred runs."""
    n_vectors = vectors.count()
    jobs = batched(range(lsh.n_passes(n_vectors)), lsh.passes_per_job)
    candidates = reduce(
        DataFrame.union,
        (
            scratch.table(_run_sorted_passes(vectors, n_vectors, job, lsh))
            for job in jobs
        ),
    )
    components = connected_components(
        _verify_window_edges(candidates, vectors, lsh), scratch
    )
    members = scratch.table(_get_unresolved_runs(candidates, components))
    cross_edge_dfs = (
        []
        if members.isEmpty()
        else _find_cross_component_edges(members, vectors, n_vectors, lsh, scratch)
    )
    return (
        connected_components(
            reduce(DataFrame.union, cross_edge_dfs, components), scratch
        )
        if cross_edge_dfs
        else components
    )


def _find_cross_component_edges(
    members: DataFrame,
    vectors: DataFrame,
    n_vectors: int,
    lsh: RandomProjectionLSH,
    scratch: ScratchSpace,
) -> list[DataFrame]:
    """Return DataFrames of edges between components that share a run. More tiles increase job count, not job size."""
    tiles_df = tiled(members, lsh.block_vectors)
    edge_dfs = []
    n_jobs = ceil(tiles_df.count() / max(n_vectors, _LEAST_JOB_VECTORS))
    for job in range(n_jobs):
        tile_vectors_df = skew_aware_join(
            tiles_df.filter(F.pmod("tile", n_jobs) == job),
            vectors.select("node", "vector"),
            ["node"],
        )
        edge_dfs.append(
            scratch.table(map_groups(tile_vectors_df, "tile", lsh.bridges, EDGE_SCHEMA))
        )
    return [edges for edges in edge_dfs if not edges.isEmpty()]


def _get_unresolved_runs(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of deferred runs that span multiple components, flagging each run's largest as `settled`."""
    members = with_component(candidates.select("run", "node").dropna(), components)
    counts_df = members.groupBy("run", "component").count()
    runs_df = counts_df.groupBy("run").agg(
        F.expr("max(struct(count, component)) AS largest"), F.expr("count(*) AS n")
    )
    return skew_aware_join(members, runs_df.filter("n > 1"), ["run"]).selectExpr(
        "run AS group",
        "node",
        "component",
        "component = largest.component AS settled",
        "1 AS weight",
    )


def _verify_window_edges(
    candidates: DataFrame, vectors: DataFrame, lsh: RandomProjectionLSH
) -> DataFrame:
    """Return the edges guaranteed by the quantized codes, plus the borderline edges confirmed by the full vectors."""
    borderline_df = (
        candidates.select("tile", "node")
        .dropna()
        .distinct()
        .join(vectors.select("node", "vector"), "node")
    )
    return (
        candidates.select("node", "other")
        .dropna()
        .union(map_groups(borderline_df, "tile", lsh.confirm, EDGE_SCHEMA))
    )


def _run_sorted_passes(
    vectors: DataFrame,
    n_vectors: int,
    passes: tuple[int, ...],
    lsh: RandomProjectionLSH,
) -> DataFrame:
    keyed_df = with_computed_columns(
        vectors.select("node", "code"),
        ["code"],
        partial(lsh.keys, passes),
        "keys array<long>",
    )
    exploded_df = keyed_df.select(
        "node", "code", F.posexplode("keys").alias("pass", "key")
    )
    # Break ties with a per-pass hash, which also lets a dense cluster spread across partitions.
    sort_keys = (
        F.col("pass"),
        F.length("code"),
        F.col("key"),
        F.xxhash64("node", F.col("pass") + passes[0]),
    )
    n_partitions = min(
        get_parallelism(vectors.sparkSession),
        1 + n_vectors * len(passes) // (_WINDOWS_PER_TASK * lsh.window),
    )
    sorted_df = exploded_df.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    prefix = F.shiftright("key", _KEY_BITS - lsh.prefix_bits(n_vectors))
    run_id = F.xxhash64(F.col("pass") + passes[0], F.length("code"), prefix).alias(
        "run"
    )
    return map_batches(
        sorted_df.select("node", "code", run_id),
        lsh.neighbours,
        f"{EDGE_SCHEMA}, tile long, run long",
    )


def _filter_linked_vectors(labelled_df: DataFrame) -> DataFrame:
    """Keep the vectors that have at least one duplicate or near duplicate, and add their `component_id`."""
    components = labelled_df.groupBy("component").agg(
        F.expr("min(first_id) AS component_id"), F.expr("sum(copies) AS n")
    )
    return skew_aware_join(
        labelled_df, components.filter("n > 1").drop("n"), ["component"]
    )


def _flag_near_centroid(linked_df: DataFrame, lsh: RandomProjectionLSH) -> DataFrame:
    """Flag vectors as `settled` if they are within half the threshold angle of their component's centroid.

    By the triangle inequality these all match each other, so their pairwise comparisons can be skipped.
    """
    sample_bucket = F.pmod(F.xxhash64("node"), _CENTROID_SAMPLE_SIZE)
    sample_df = (
        linked_df.groupBy("component", sample_bucket)
        .agg(F.min_by("code", "node").alias("code"))
        .select("component", "code")
    )
    centroids_df = map_groups(
        sample_df,
        "component",
        _compute_centroids,
        "component long, centre array<float>",
    )
    members = skew_aware_join(linked_df.drop("code"), centroids_df, ["component"])
    min_cosine = cos(acos(lsh.cosine) / 2) + 1e-9

    def is_near_centroid(vectors: pa.ListArray, centroids: pa.ListArray) -> ColumnBatch:
        (values, offsets), (centroid_values, _) = flatten_lists(vectors), flatten_lists(
            centroids
        )
        values, centroid_values = _rescale_vectors(values, offsets), _rescale_vectors(
            centroid_values, offsets
        )
        dot, *squared_norms = (
            np.add.reduceat(products, offsets[:-1])
            for products in (values * centroid_values, values**2, centroid_values**2)
        )
        return [dot > min_cosine * np.sqrt(np.multiply(*squared_norms))]

    flagged_df = with_computed_columns(
        members, ["vector", "centre"], is_near_centroid, "settled boolean"
    )
    return flagged_df.selectExpr(
        "component AS group",
        "node",
        "settled",
        "copies",
        "vector",
        "digest",
        "component_id",
    )


def _count_edges(members: DataFrame, lsh: RandomProjectionLSH) -> DataFrame:
    tiles_df = tiled(
        members.drop("digest", "component_id").withColumn("weight", F.lit(1)),
        lsh.block_vectors,
    )
    tile_counts_df = map_groups(
        tiles_df, "tile", lsh.count_links, "node long, n_links long"
    )
    core_sizes_df = members.groupBy("group").agg(
        F.expr("sum(if(settled, copies, 0)) AS core")
    )
    implied_counts_df = skew_aware_join(members, core_sizes_df, ["group"]).selectExpr(
        "node", "if(settled, core, copies) - 1 AS n_links"
    )
    return (
        implied_counts_df.union(tile_counts_df)
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _quantize_vectors(vectors: pa.ListArray) -> ColumnBatch:
    """Quantize each vector to int8, scaling its largest absolute value to 127."""
    values, offsets = flatten_lists(vectors)
    max_abs = np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), np.diff(offsets)
    )
    quantized = np.rint(values.astype(np.float64) / max_abs * 127).astype(np.int8)
    return [to_string_array(quantized, offsets).view(pa.large_binary())]


def _compute_centroids(block: pa.RecordBatch) -> ColumnBatch:
    """Compute each component's unnormalized centroid. Integer sums are order-independent, so task retries agree."""
    components, (values, offsets) = block["component"].to_numpy(), flatten_bytes(
        block["code"]
    )
    group_offsets = run_offsets(components)
    lengths = np.diff(offsets)
    centroid_offsets = sizes_to_offsets(lengths[group_offsets[:-1]])
    output_indices = concat_ranges(
        np.repeat(centroid_offsets[:-1], np.diff(group_offsets)), lengths
    )
    return components[group_offsets[:-1]], to_list_array(
        np.bincount(output_indices, values.view(np.int8)), centroid_offsets
    )


def _quantization_angle_bounds(norms: np.ndarray, n_dims: int) -> np.ndarray:
    """Return an upper bound on the angle between each code and its vector, given at most 0.5 error per dimension."""
    return np.arcsin(np.minimum(1, np.sqrt(n_dims) / 2 / norms)) + 1e-7


def _rescale_vectors(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two, keeping squares in range without changing cosines."""
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, np.repeat(-exponents, np.diff(offsets)))


def _to_scaled_matrix(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Gather the vectors at `rows` into a rescaled matrix. They must all have the same length."""
    length = offsets[rows[0] + 1] - offsets[rows[0]]
    selected = values[concat_ranges(offsets[rows], np.full(len(rows), length))]
    return _rescale_vectors(selected, np.arange(len(rows) + 1) * length).reshape(
        len(rows), length
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
