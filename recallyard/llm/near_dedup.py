"""Near-duplicate detection with bottom-k MinHash sketches, verified on the full shingle sets.

1. Sketch each text with a single hash function and count the sketch values across the corpus.
   Index each text under its rarest values only (prefix filtering), which is enough to find every
   match and avoids long posting lists for common phrases. Most texts are not indexed at all and
   need no further work.
2. Collapse texts with identical shingle sets into one node. Assign each node to a *hub*, the most
   representative text in any of its posting lists, and compare a hub's members with the hub and
   each other in size-bounded *tiles*. This connects a large near-duplicate cluster in linear time.
3. Compare texts that share a posting list but are still in different components in additional
   tiles, so that no edge is missed.

Within a tile, candidate pairs are filtered by union sketches and verified by exact Jaccard
similarity. Each tile returns a spanning forest rather than all matching pairs.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    floor,
    lit,
    nvl,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from recallyard.llm.batches import changes, split_batch
from recallyard.llm.blocks import Block, BlockedCorpus, SharedHashCounter, BlockConfig
from recallyard.llm.shingles import ShingleSimilarity, label_components
from recallyard.operators.components import contract_to_stars
from recallyard.operators.joins import join_dimension
from recallyard.sources.scratch import materialize, materialize_measuring

TILE_BYTES = 1 << 20

# Distinguishes rows with duplicate or null ids.
_TEXT_HASH = "xxhash64(string(text)) AS text_hash"

# Per-text overhead counted towards the tile size, to bound the dimensions of the tile's matrices.
_TEXT_OVERHEAD_BYTES = 2048


def near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_bytes: int = TILE_BYTES,
    sizing: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Group near duplicates into connected components and flag the smallest id in each as kept.

    Returns only `doc_id`, `n_shingles`, `component_id` and `kept`, for each input row. A text
    without words never matches. Rows that share an id are each evaluated on their own text, and a
    row with a null id is kept only if all ids in its component are null. A task compares at most
    two buckets of about `tile_bytes` of text; like `sizing`, this does not affect the result.
    """
    return _flag_near_duplicates(docs, similarity, tile_bytes, sizing).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    tile_bytes: int = TILE_BYTES,
    sizing: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return the rows kept by `near_duplicates` with all columns, deduplicated by id and text."""
    retained = _flag_near_duplicates(docs, similarity, tile_bytes, sizing).filter(
        "kept"
    )
    # A single key column lets the join and the window share one shuffle of the texts.
    join_key_expr = "concat_ws(':', text_hash, bigint(doc_id)) AS identity"
    retained = retained.selectExpr(join_key_expr)
    keyed_rows = docs.selectExpr("doc_id", _TEXT_HASH, "struct(*) AS row").selectExpr(
        join_key_expr, "row"
    )
    is_first = (
        row_number().over(Window.partitionBy("identity").orderBy("identity")) == 1
    )
    retained_rows = keyed_rows.join(retained, "identity", "left_semi")
    return retained_rows.withColumn("first", is_first).filter("first").select("row.*")


def _flag_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity, tile_bytes: int, sizing: BlockConfig
) -> DataFrame:
    texts = docs.selectExpr("doc_id", "text", _TEXT_HASH)
    indexed = materialize(_build_inverted_index(texts, similarity, sizing))
    distinct_sets = materialize(
        indexed.filter("node IS NOT NULL")
        .groupBy("node", "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            first(struct("lists", "text")).alias("one"),
        )
        .select("node", "n_shingles", "first_id", "one.*")
        .withColumn("weight", octet_length("text") + _TEXT_OVERHEAD_BYTES)
    )
    stars = _CandidateTiler(distinct_sets, similarity, tile_bytes).stars()
    components = _with_component_labels(distinct_sets.select("node", "first_id"), stars)
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_labels = join_dimension(components, component_ids, ["component"]).select(
        "node", "component_id"
    )

    rows = indexed.select("doc_id", "n_shingles", "text_hash", "node")
    singletons = rows.filter("node IS NULL").withColumn("component_id", col("doc_id"))
    labelled = (
        join_dimension(rows, node_labels, ["node"]).unionByName(singletons).drop("node")
    )
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def _build_inverted_index(
    docs: DataFrame, similarity: ShingleSimilarity, sizing: BlockConfig
) -> DataFrame:
    """Return each document's shingle count and, if indexed, its posting lists, node and text."""
    blocks = BlockedCorpus(docs, sizing)
    hash_counter = SharedHashCounter(blocks)
    return blocks.revisit(
        hash_counter.take(blocks, partial(_compute_sketch_values, similarity)),
        partial(_assign_inverted_lists, similarity, hash_counter),
        "doc_id bigint, text_hash bigint, n_shingles bigint, node binary, lists array<bigint>, "
        "text string",
    )


def _compute_hash_sets(similarity: ShingleSimilarity, block: Block) -> list[np.ndarray]:
    return [
        hashes
        for batch in split_batch(block.rows)
        for hashes in similarity.hash_sets(batch["text"])
    ]


def _compute_sketch_values(
    similarity: ShingleSimilarity, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    sketches = [
        hashes[: similarity.sketch_size]
        for hashes in _compute_hash_sets(similarity, block)
    ]
    return np.concatenate(sketches), np.repeat(
        np.arange(len(sketches)), list(map(len, sketches))
    )


def _assign_inverted_lists(
    similarity: ShingleSimilarity,
    census: SharedHashCounter,
    block: Block,
    mail: pa.Table,
) -> pa.Table:
    """Assign posting lists and node ids (set digests, prefixed so that typical sets sort first)."""
    hash_sets = _compute_hash_sets(similarity, block)
    sketches = [hash_set[: similarity.sketch_size] for hash_set in hash_sets]
    end_offsets = np.cumsum([len(values) for values in sketches])
    frequencies = np.split(
        census.counts(mail, np.concatenate(sketches)), end_offsets[:-1]
    )
    nodes, index_keys = [], []
    for hashes, sketch, counts in zip(hash_sets, sketches, frequencies):
        rarest = np.argsort(counts, kind="stable")[
            : similarity.values_to_index(len(hashes))
        ]
        index_keys.append(sketch[rarest[counts[rarest] > 0]].view(np.int64))
        if len(index_keys[-1]):
            n_rare = np.count_nonzero(2 * counts <= np.median(counts))
            digest = hashlib.blake2b(hashes.tobytes(), digest_size=15).digest()
            nodes.append(bytes([255 * n_rare // len(sketch)]) + digest)
        else:
            nodes.append(None)
    nodes = pa.array(nodes, pa.binary())
    return pa.table(
        {
            "doc_id": block.rows["doc_id"],
            "text_hash": block.rows["text_hash"],
            "n_shingles": pa.array(
                [len(hash_set) for hash_set in hash_sets], pa.int64()
            ),
            "node": nodes,
            "lists": pa.array(index_keys, pa.list_(pa.int64())),
            "text": pc.if_else(nodes.is_valid(), block.rows["text"], None),
        }
    )


def _with_component_labels(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """Add `component`, the smallest node id in each node's connected component."""
    joined = nodes.join(stars.selectExpr("high AS node", "low"), "node", "left")
    return joined.withColumn("component", coalesce("low", "node")).drop("low")


def _merge_components(stars: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge star graphs along `edges` between their centres. Only those edges need contracting."""
    merged = contract_to_stars(edges)
    relabelled = join_dimension(
        stars, merged.selectExpr("high AS low", "low AS centre"), ["low"], "left"
    )
    return materialize(
        relabelled.selectExpr("high", "coalesce(centre, low) AS low").union(merged)
    )


class _CandidateTiler:
    """Groups distinct sets that share a posting list into size-bounded tiles for comparison."""

    def __init__(
        self, distinct_sets: DataFrame, similarity: ShingleSimilarity, tile_bytes: int
    ):
        self._sets = distinct_sets
        self._similarity = similarity
        self._tile_bytes = tile_bytes
        self._entries = distinct_sets.select(
            "node", "weight", explode("lists").alias("list")
        )

    def stars(self) -> DataFrame:
        """Return an edge from each linked node (`high`) to its component's minimum node (`low`)."""
        list_hubs = self._entries.groupBy("list").agg(F.min("node").alias("hub"))
        members = join_dimension(self._entries, list_hubs, ["list"]).groupBy(
            "node", "weight"
        )
        members = materialize(members.agg(F.min("hub").alias("hub")))

        # Merge the buckets of a large hub by comparing the component roots found in each.
        stars = None
        candidates = members
        has_pending = True
        while has_pending:
            edges = materialize(self._compare(self._around_hubs(candidates)))
            stars = (
                contract_to_stars(edges)
                if stars is None
                else _merge_components(stars, edges)
            )
            roots = candidates.join(
                edges.selectExpr("low AS node"), "node", "left_semi"
            )
            roots = roots.join(stars.selectExpr("high AS node"), "node", "left_anti")
            split_hubs = self._lots(candidates, "hub").filter("lots > 1").select("hub")
            candidates = materialize(join_dimension(roots, split_hubs, ["hub"]))
            has_pending = (
                not candidates.groupBy("hub").count().filter("count > 1").isEmpty()
            )

        edges, metrics = materialize_measuring(
            self._compare(self._still_apart(_with_component_labels(members, stars))),
            rows=count("*"),
        )
        return _merge_components(stars, edges) if metrics["rows"] else stars

    def _lots(self, members: DataFrame, key: str) -> DataFrame:
        """Compute the number of buckets (`lots`) each group needs to fit the tile size."""
        n_buckets = ceil(F.sum("weight") / self._tile_bytes).alias("lots")
        return members.groupBy(key).agg(n_buckets)

    def _around_hubs(self, members: DataFrame) -> DataFrame:
        """Assign each bucket of a hub's members to a tile, replicating the hub into every one."""
        bucket_counts = self._lots(members, "hub")
        bucketed = join_dimension(members.filter("node != hub"), bucket_counts, ["hub"])
        bucketed = bucketed.selectExpr(
            "node", "hub", "pmod(xxhash64(node), lots) AS lot"
        )
        hubs = bucket_counts.selectExpr(
            "hub AS node", "hub", "explode(sequence(0, lots - 1)) AS lot"
        )
        assignments = bucketed.unionByName(hubs)
        return assignments.selectExpr(
            "node", "node AS component", "struct(hub, lot) AS tile"
        )

    def _still_apart(self, members: DataFrame) -> DataFrame:
        """Assign additional tiles to sets that may share a posting list with another component.

        A hub's members are split into groups (`team`): one per component larger than a bucket, and
        one for the rest. A set is compared with the buckets of each group that contains another
        component, if that group is in its own multi-bucket hub or on one of its posting lists. A
        large component is therefore never compared with itself. A posting list is used only if the
        group's sets on it are close enough in size to reach the threshold.
        """
        sizes = members.groupBy("hub", "component").agg(F.sum("weight").alias("weight"))
        large_component = when(col("weight") > self._tile_bytes, col("component"))
        sizes = materialize(
            sizes.withColumn("team", concat("hub", nvl(large_component, lit(b""))))
        )
        groups = join_dimension(
            sizes.drop("weight"), self._lots(sizes, "team"), ["team"]
        )
        members = materialize(join_dimension(members, groups, ["hub", "component"]))

        candidate_group = struct("hub", "team", "lots").alias("rival")
        single_component = expr(
            "if(min(component) = max(component), min(component), NULL) AS sole"
        )
        split_hubs = self._lots(sizes, "hub").filter("lots > 1").select("hub")
        same_hub_groups = (
            members.groupBy("hub", candidate_group)
            .agg(single_component)
            .join(split_hubs, "hub")
        )
        indexed_members = self._sets.select("node", "n_shingles", "lists").join(
            members, "node"
        )
        postings = indexed_members.withColumn("list", explode("lists")).drop("lists")
        size = col("n_shingles")
        threshold = self._similarity.threshold
        size_bounds = (F.min(size).alias("least"), F.max(size).alias("most"))
        shared_list_candidates = (
            join_dimension(
                postings,
                postings.groupBy("list", candidate_group).agg(
                    single_component, *size_bounds
                ),
                ["list"],
            )
            .filter(floor(col("least") * threshold) <= size)
            .filter(floor(size * threshold) <= col("most"))
            .drop("n_shingles", "least", "most")
        )
        own_bucket_expr = "struct(team, pmod(xxhash64(node), lots) AS lot)"
        return (
            join_dimension(members, same_hub_groups, ["hub"])
            .unionByName(shared_list_candidates.filter("hub != rival.hub").drop("list"))
            .filter("NOT component <=> sole")
            .selectExpr("node", "component", f"{own_bucket_expr} AS own", "rival")
            .distinct()
            .withColumn("lot", expr("explode(sequence(0, rival.lots - 1))"))
            .withColumn("tile", expr("sort_array(array(own, struct(rival.team, lot)))"))
            .select("node", "component", "tile")
        )

    def _compare(self, assignments: DataFrame) -> DataFrame:
        """Compare the texts in each tile and return edges between matching components."""
        similarity = self._similarity
        assigned_texts = join_dimension(
            assignments, self._sets.select("node", "text"), ["node"]
        )
        # Hash collisions are harmless: the colliding tiles are just compared together.
        tiles = assigned_texts.select(
            xxhash64("tile").alias("tile"), "component", "text"
        ).groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: _build_spanning_forest(similarity, tile),
            "high binary, low binary",
        )


def _build_spanning_forest(similarity: ShingleSimilarity, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("component")
    components = tile["component"].combine_chunks()
    group_ids = np.cumsum(changes(components.to_numpy(zero_copy_only=False)))
    adjacency = similarity.links(tile["text"].combine_chunks(), group_ids)
    roots = label_components(adjacency | (group_ids[:, None] == group_ids))
    relabelled = np.flatnonzero(changes(group_ids) & (group_ids[roots] != group_ids))
    return pa.table(
        {"high": components.take(relabelled), "low": components.take(roots[relabelled])}
    )
