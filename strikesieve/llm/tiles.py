"""Pairwise comparison within groups of any size, split into tiles that each fit in one task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.llm.arrays import run_offsets
from strikesieve.llm.batches import numbers
from strikesieve.operators.joins import skew_aware_join


def tiled(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each `(group, node, settled, weight)` row to every tile in which it must be compared.

    Members flagged `settled` need no comparison with each other. Settled and unsettled members are hashed into
    separate blocks with a total weight of about `block_weight`, and each tile pairs an unsettled block with any block.
    Every pair with at least one unsettled member is therefore compared in exactly one `tile`: either on opposite
    `side`s (-1 and 1), or with both on side 0.
    """
    block_counts_df = members_df.groupBy("group").agg(
        F.expr(f"ceil(sum(if(settled, 0, weight)) / {block_weight}) AS n_open"),
        F.expr(f"ceil(sum(if(settled, weight, 0)) / {block_weight}) AS n_settled"),
    )
    replicated_df = skew_aware_join(
        members_df, block_counts_df.filter("n_open > 0"), ["group"]
    ).selectExpr(
        "*",
        "if(settled, n_open, 0) + pmod(xxhash64(node), if(settled, n_settled, n_open)) AS block",
        "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1)) AS facing",
    )
    return replicated_df.selectExpr(
        "xxhash64(group, least(block, facing), greatest(block, facing)) AS tile",
        "tinyint(sign(block - facing)) AS side",
        *(
            name
            for name in members_df.columns
            if name not in ("group", "settled", "weight")
        ),
    )


def iter_tile_sides(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile in a batch of complete tiles.

    For side 0, both are the same array.
    """
    tile, side = numbers(batch, "tile", "side")
    for start, end in pairwise(run_offsets(tile).tolist()):
        rows = np.arange(start, end)
        left, right = (
            (rows, rows)
            if side[start] == 0
            else (rows[side[rows] < 0], rows[side[rows] > 0])
        )
        if len(rows) > 1 and len(left) and len(right):
            yield left, right
