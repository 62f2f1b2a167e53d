"""Near-duplicate detection using an inverted-index self-join on MinHash signatures.

Each distinct text is indexed by its (coordinate, value) pairs. Two texts form a candidate pair if enough coordinates
match, and get an edge if their exact Jaccard similarity meets the threshold. Two optimizations keep the join small:

- Prefix filtering: signatures that match on `t` of `n` coordinates share one of the `n - t + 1` rarest pairs of each,
  so only those posting lists are merged. Longer lists are skipped, and their matches are counted from the signatures.
- Component pruning: texts already in the same connected component are never compared. Members of a posting list are
  first compared with its leader, which resolves a cluster of duplicates in linear time. Members still outside the
  list's largest component are then compared with the whole list, so no edge that affects the components is missed.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikesieve.llm.arrays import to_list_array, flatten_lists, run_offsets
from strikesieve.llm.batches import (
    ColumnBatch,
    map_groups,
    numbers,
    with_computed_columns,
)
from strikesieve.llm.components import EDGE_SCHEMA, connected_components, with_component
from strikesieve.llm.identity import DOCUMENT_KEY, document_key_columns
from strikesieve.llm.shingles import (
    compute_match_threshold,
    intersection_size,
    build_shingle_sets,
    compute_minhash_signatures,
)
from strikesieve.llm.tiles import iter_tile_sides, tiled
from strikesieve.operators.execution import materialize
from strikesieve.operators.joins import skew_aware_join
from strikesieve.operators.scratch import ScratchSpace

# Fixed weight added to each text's shingle count, so that a block is bounded in both bytes and number of texts.
_TEXT_WEIGHT = 1000
# Below this many blocks of unresolved members, tiled comparison of a list is about as fast as another leader round.
_CROWDED_BLOCKS = 8


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for MinHash near-duplicate detection.

    `miss_probability` is the false negative rate for a pair at exactly `similarity`; it drops steeply for more
    similar pairs. `block_texts` only affects task sizing.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_coordinates: int = 128
    miss_probability: float = 1e-6
    block_texts: int = 256

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or self.shingle_words < 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "need shingles of a word or more, a similarity in (0, 1], and enough coordinates for it"
            )

    @property
    def min_collisions(self) -> int:
        return compute_match_threshold(
            self.n_coordinates, self.similarity, self.miss_probability
        )

    def sketch(self, texts: pa.Array) -> ColumnBatch:
        fingerprints, offsets = build_shingle_sets(texts, self.shingle_words)
        signatures = compute_minhash_signatures(
            fingerprints, offsets, self.n_coordinates
        ).ravel()
        return np.diff(offsets), to_list_array(
            signatures, np.arange(len(offsets)) * self.n_coordinates
        )

    def full_sets(self, texts: pa.Array) -> ColumnBatch:
        fingerprints, offsets = build_shingle_sets(texts, self.shingle_words)
        return [to_list_array(fingerprints.view(np.int64), offsets)]

    def collide(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Return the rows of each tile that are in a candidate pair. One row of each pair lists the other as a partner."""
        tile, node, component = numbers(batch, "tile", "node", "component")
        signatures = flatten_lists(batch["signature"])[0].reshape(len(batch), -1)
        rarer_coords, offsets = flatten_lists(batch["rarer"])
        min_matches = self.min_collisions
        is_paired = np.zeros(len(batch), bool)
        partners = {}
        for left, right in iter_tile_sides(batch):
            for row in left.tolist():
                candidates = right[right > row] if left is right else right
                candidates = candidates[component[candidates] != component[row]]
                # Skip pairs that share a rarer posting list, since they are handled in that list.
                skip_coords = rarer_coords[offsets[row] : offsets[row + 1]]
                candidates = candidates[
                    (
                        signatures[candidates[:, None], skip_coords]
                        != signatures[row, skip_coords]
                    ).all(axis=1)
                ]
                candidates = candidates[
                    np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
                    >= min_matches
                ]
                if len(candidates):
                    is_paired[row], is_paired[candidates], partners[row] = (
                        True,
                        True,
                        node[candidates],
                    )
        rows = np.flatnonzero(is_paired)
        return (
            tile[rows],
            node[rows],
            component[rows],
            [partners.get(row, []) for row in rows.tolist()],
        )

    def confirm(self, batch: pa.RecordBatch) -> ColumnBatch:
        """Verify candidates by exact Jaccard similarity and return edges between their components, at most one per row."""
        tile, node, component = numbers(batch, "tile", "node", "component")
        partners, partner_offsets = flatten_lists(batch["partners"])
        fingerprints, set_offsets = flatten_lists(batch["shingles"])
        shingle_sets = np.split(fingerprints.view(np.uint64), set_offsets[1:-1])
        component = component.copy()
        numerator, denominator = Fraction(str(self.similarity)).as_integer_ratio()
        edges = []
        for start, end in pairwise(run_offsets(tile).tolist()):
            row_by_node = dict(zip(node[start:end].tolist(), range(start, end)))
            labels = component[start:end]
            for row in range(start, end):
                for other in map(
                    row_by_node.get,
                    partners[partner_offsets[row] : partner_offsets[row + 1]].tolist(),
                ):
                    if component[row] == component[other]:
                        continue
                    overlap = intersection_size(shingle_sets[row], shingle_sets[other])
                    if denominator * overlap >= numerator * (
                        len(shingle_sets[row]) + len(shingle_sets[other]) - overlap
                    ):
                        edges.append((component[row], component[other]))
                        labels[labels == component[other]] = component[row]
        return np.array(edges, np.int64).reshape(-1, 2).T


def find_near_duplicates(
    documents: DataFrame,
    config: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated.
    Rows with duplicate ids each produce an output row. `component_id` is null only if the component has no non-null
    id. Other columns are ignored, and empty input returns no rows.
    """
    clusters = _cluster_documents(documents, config, id_column, text_column)
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return clusters.select(
        F.col("id").alias(id_column),
        "n_shingles",
        "component_id",
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component: one with the smallest id, with all its columns."""
    duplicate_keys = (
        _cluster_documents(documents, config, id_column, text_column)
        .filter("NOT leads")
        .select(*DOCUMENT_KEY)
    )
    keyed_rows = documents.select(
        F.struct("*").alias("row"), *document_key_columns(id_column, text_column)
    ).dropDuplicates(DOCUMENT_KEY)
    return keyed_rows.join(duplicate_keys, DOCUMENT_KEY, "left_anti").select("row.*")


def _cluster_documents(
    documents: DataFrame, config: MinHash, id_column: str, text_column: str
) -> DataFrame:
    text = F.coalesce(text_column, F.lit(""))
    keyed_rows = documents.select(
        F.struct(
            *document_key_columns(id_column, text_column), F.col(id_column).alias("id")
        ).alias("row"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        with_signatures = with_computed_columns(
            keyed_rows,
            ["text"],
            config.sketch,
            "n_shingles long, signature array<long>",
            consume=True,
        )
        deduplicated = with_signatures.groupBy("digest").agg(
            F.min("row").alias("row"),
            *(F.first(name).alias(name) for name in ("n_shingles", "signature")),
        )
        sketches = scratch.table(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        prefixes = scratch.table(
            _build_prefixes(sketches, config, scratch).join(
                sketches.drop("digest"), "node"
            )
        )
        indexed_texts = (
            keyed_rows.select("row", "text")
            .join(prefixes.select("row", "node"), "row")
            .dropDuplicates(["node"])
        )
        shingle_sets = with_computed_columns(
            indexed_texts.drop("row"),
            ["text"],
            config.full_sets,
            "shingles array<long>",
            consume=True,
        )
        components = _merge_posting_lists(
            prefixes, scratch.table(shingle_sets), config, scratch
        )

        texts = with_component(sketches.drop("signature"), components)
        texts = skew_aware_join(
            texts.drop("row"),
            texts.groupBy("component").agg(F.min("row").alias("first")),
            ["component"],
        )
        clustered = skew_aware_join(keyed_rows.drop("text"), texts, ["digest"])
        clustered = clustered.withColumn(
            "first", F.expr("if(n_shingles = 0, row, first)")
        )
        return materialize(
            clustered.selectExpr(
                "row.*",
                "n_shingles",
                "first.id AS component_id",
                "row = first AS leads",
            )
        )


def _build_prefixes(
    sketches: DataFrame, config: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Build each text's `prefix`: its rarest posting lists in order of increasing size, excluding singleton lists."""
    coordinates = sketches.filter("n_shingles > 0").select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = coordinates.select(
        "node", "coordinate", F.xxhash64("coordinate", "value").alias("list")
    )
    shared_lists = scratch.table(postings.groupBy("list").count().filter("count > 1"))
    sorted_lists = F.sort_array(F.collect_list(F.struct("count", "list", "coordinate")))
    # Singleton lists are the rarest, so they count toward the prefix length even though they were filtered out.
    prefix_length = F.size("lists") - config.min_collisions + 1
    lists_by_text = (
        postings.join(shared_lists, "list")
        .groupBy("node")
        .agg(sorted_lists.alias("lists"))
        .filter(prefix_length > 0)
    )
    return lists_by_text.select(
        "node", F.slice("lists", 1, prefix_length).alias("prefix")
    )


def _merge_posting_lists(
    prefixes: DataFrame, shingle_sets: DataFrame, config: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return the same connected components as verifying every candidate pair in every posting list would."""

    def find_edges(members: DataFrame) -> DataFrame:
        tiles = tiled(members, config.block_texts * _TEXT_WEIGHT).join(
            prefixes.select("node", "signature"), "node"
        )
        candidates = map_groups(
            tiles,
            "tile",
            config.collide,
            "tile long, node long, component long, partners array<long>",
        )
        return map_groups(
            candidates.join(shingle_sets, "node"), "tile", config.confirm, EDGE_SCHEMA
        )

    def count_large_list_backlog(members: DataFrame) -> int:
        return members.filter(
            f"NOT settled AND n_open > {_CROWDED_BLOCKS * config.block_texts}"
        ).count()

    prefix_entries = prefixes.select(
        "*", F.posexplode("prefix.list").alias("place", "list")
    )
    postings = prefix_entries.selectExpr(
        "list",
        "node",
        f"n_shingles + {_TEXT_WEIGHT} AS weight",
        "slice(prefix.coordinate, 1, place) AS rarer",
    )
    components = prefixes.selectExpr("node", "node AS other").limit(0)
    members = scratch.table(
        _find_cross_component_postings(postings, components, draw=0)
    )
    backlog = count_large_list_backlog(members)
    # Resample leaders as long as each round more than halves the number of unresolved members in large lists.
    for draw in count(1):
        components = connected_components(
            components.union(find_edges(_build_leader_groups(members))), scratch
        )
        members = scratch.table(
            _find_cross_component_postings(postings, components, draw)
        )
        previous_backlog = backlog
        backlog = count_large_list_backlog(members)
        if not 0 < backlog < previous_backlog / 2:
            break
    if members.isEmpty():
        return components
    return connected_components(
        components.union(find_edges(_pool_lists_by_leader(members))), scratch
    )


def _find_cross_component_postings(
    postings: DataFrame, components: DataFrame, draw: int
) -> DataFrame:
    """Return the postings of lists that span multiple components.

    Postings in a list's largest component are marked `settled`, and one is chosen as `leader` by a hash seeded with `draw`.
    """
    labelled = with_component(postings, components)
    leader_key = F.struct(
        F.xxhash64("node", F.lit(draw)).alias("lot"), "node", "weight", "component"
    )
    component_stats = labelled.groupBy("list", "component").agg(
        F.count("*").alias("size"), F.max(leader_key).alias("leader")
    )
    list_stats = component_stats.groupBy("list").agg(
        F.max(F.struct("size", "leader"))["leader"].alias("leader"),
        (F.sum("size") - F.max("size")).alias("n_open"),
    )
    cross_component = skew_aware_join(
        labelled, list_stats.filter("n_open > 0"), ["list"]
    )
    return cross_component.withColumn("settled", F.expr("component = leader.component"))


def _build_leader_groups(members: DataFrame) -> DataFrame:
    """Group each unresolved member with the leaders of its rarest and most frequent posting lists for comparison."""
    leaders = F.array(
        F.min_by("leader", F.size("rarer")), F.max_by("leader", F.size("rarer"))
    )
    assignments = (
        members.filter("NOT settled")
        .groupBy("node", "weight", "component")
        .agg(leaders.alias("leaders"))
    )
    group_members = assignments.withColumn("leader", F.explode("leaders")).selectExpr(
        "leader.node AS group",
        """inline(array(struct(node, weight, component, true AS settled),
                        struct(leader.node, leader.weight, leader.component, false AS settled)))""",
    )
    return group_members.distinct().withColumn("rarer", F.array().cast("array<int>"))


def _pool_lists_by_leader(members: DataFrame) -> DataFrame:
    """Merge posting lists with the same leader into one group, to avoid shuffling a text once per list.

    Every list picks its leader using the same hash, so lists with the same leader mostly contain the same texts.
    """
    group_keys = (
        F.col("leader.node").alias("group"),
        "node",
        "settled",
        "weight",
        "component",
    )
    return members.groupBy(*group_keys).agg(
        F.min_by("rarer", F.size("rarer")).alias("rarer")
    )
