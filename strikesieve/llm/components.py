"""Connected components: a distributed algorithm for large graphs, and in-memory union-find for use within a task."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.llm.batches import ColumnBatch, map_batches, numbers
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.scratch import ScratchSpace

EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = 2**18
) -> DataFrame:
    """Reduce `(node, other)` edges to one edge from each non-root node to its root, the component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows and neighbours are only aggregated, so high-degree nodes add no cost.
    Before each step, tasks contract about `edges_per_task` edges at a time into stars to shorten the paths.
    """
    edges = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node > other")
    while True:
        edges = scratch.table(edges)
        coalesced_df = edges.coalesce(1 + edges.count() // edges_per_task)
        edges = scratch.table(
            map_batches(
                coalesced_df, partial(_contract_edges, edges_per_task), EDGE_SCHEMA
            )
        )
        symmetric_df = edges.union(edges.select("other", "node"))
        node_stats_df = symmetric_df.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        if node_stats_df.filter("lowest < node AND degree > 1").count() == 0:
            return edges
        targets_df = node_stats_df.selectExpr(
            "node AS other", "least(node, lowest) AS target"
        )
        large_star_df = skew_aware_join(edges, targets_df, ["other"]).select(
            "node", "target"
        )
        joined_df = skew_aware_join(
            large_star_df,
            large_star_df.groupBy("node").agg(F.min("target").alias("other")),
            ["node"],
        )
        edges = joined_df.selectExpr(
            "if(target = other, node, target) AS node", "other"
        ).distinct()


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column holding the smallest node connected to each row's `node`."""
    return (
        skew_aware_join(df, components, ["node"], "left")
        .withColumn("component", F.coalesce("other", "node"))
        .drop("other")
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging `left` with `right` pairwise. A root is its set's smallest index."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            yield _to_star_edges(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _to_star_edges(pa.concat_batches(buffered))


def _to_star_edges(edges: pa.RecordBatch) -> ColumnBatch:
    nodes, endpoints = np.unique_inverse(
        np.concatenate(numbers(edges, "node", "other"))
    )
    roots = nodes[union_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return nodes[nodes != roots], roots[nodes != roots]
