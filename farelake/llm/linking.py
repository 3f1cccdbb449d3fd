"""Link matching members within each group without enumerating all pairs.

Each group is split into bounded blocks, and a task computes a spanning forest for its block. This
fully resolves single-block groups. In a larger group, a few anchor members are replicated to every
block, and all blocks select the same anchor as the hub. Members connected to the hub are already in
one component, which covers most of a near-duplicate group. Only the remaining unmatched members are
compared against the other blocks, again in bounded tiles. No connectivity is lost, and a very large
duplicate group takes linear work.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    size_partitions,
)

_ANCHORS = 16
_NO_HUB = -1
_BATCH_BYTES = 1 << 20
_UNMATCHED_TILES_PER_TASK = 8
_TILE_KEY = ("group", "block", "across")
_MEMBER_COLUMNS = ("node", "part", "marked", "weight", "payload")
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "part", "group", "block", "hub", "weight")]
    + [("payload", pa.binary())]
)


class Comparator(Protocol):
    """Compares the payloads of one tile, addressed by index."""

    def likely(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that may match `member`, most likely first."""

    def linked(self, member: int, candidate: int) -> bool:
        """Return whether a candidate pair is a match."""


ComparatorFactory = Callable[[Sequence[bytes]], Comparator]


def filter_multi_member_groups(
    members: DataFrame, row_count: int, block_weight: int
) -> DataFrame:
    """Drop singleton groups and add each remaining group's `size` and number of `blocks`.

    `members` has `row_count` rows with the columns `group`, `node` and `weight`.
    """
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), _block_count(block_weight)
    )
    return members.join(
        materialize(size_partitions(sizes.where("size > 1"), row_count)), "group"
    )


def build_spanning_edges(
    members: DataFrame, make_comparator: ComparatorFactory, block_weight: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connectivity as each group's matching pairs.

    `members` is the output of `filter_multi_member_groups` plus a binary `payload` for the
    comparator. The edges are materialized, so rereading them does not repeat any comparisons.
    """
    node, num_blocks = col("node"), col("blocks")
    is_anchor = (num_blocks > 1) & (pmod(xxhash64(node, "group"), "size") < _ANCHORS)
    hash_block = array(pmod(xxhash64(node), num_blocks))
    assigned = members.withColumns(
        {"part": node, "marked": is_anchor, "across": lit(0)}
    ).select(
        "*",
        explode(when(col("marked"), _up_to(num_blocks)).otherwise(hash_block)).alias(
            "block"
        ),
    )
    forests, metrics = materialize_with_metrics(
        _map_tiles(_partition_by_tile(assigned), make_comparator, _link_within_block),
        large=F.count("hub"),
        strays=expr("count_if(part != hub)"),
    )
    edges = forests.selectExpr("node", "part AS other")
    if not metrics["strays"]:
        return edges

    tiles = _build_unmatched_tiles(
        forests.where("hub IS NOT NULL"), metrics["large"], block_weight
    )
    cross_block_edges = _map_tiles(tiles, make_comparator, _link_unmatched).selectExpr(
        "node", "part AS other"
    )
    return edges.unionByName(materialize(cross_block_edges))


def _block_count(
    block_weight: int, condition: Column | None = None, alias: str = "blocks"
) -> Column:
    weight = least("weight", lit(block_weight))
    total = F.sum(weight if condition is None else when(condition, weight))
    return ceil(total / block_weight).alias(alias)


def _up_to(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _build_unmatched_tiles(
    members: DataFrame, row_count: int, block_weight: int
) -> DataFrame:
    """Build sorted tiles that pair each batch of unmatched members with each block of its group.

    Members of the batch are flagged as `marked`.
    """
    is_unmatched = col("part") != col("hub")
    counts = members.groupBy("group").agg(
        (F.max("block") + 1).alias("blocks"),
        _block_count(block_weight, is_unmatched, "batches"),
    )
    unresolved_groups, metrics = materialize_with_metrics(
        size_partitions(counts.where("batches > 0"), row_count),
        tiles=expr("sum(blocks * batches)"),
    )
    members_with_counts = members.join(unresolved_groups, "group")
    block_members = members_with_counts.withColumn("marked", lit(False)).withColumn(
        "across", explode(_up_to(col("batches")))
    )
    probes = (
        members_with_counts.where(is_unmatched)
        .withColumns({"marked": lit(True), "across": pmod(F.hash("node"), "batches")})
        .withColumn("block", explode(array_remove(_up_to(col("blocks")), col("block"))))
    )
    tiles = _partition_by_tile(block_members.unionByName(probes))
    return size_partitions(tiles, metrics["tiles"], _UNMATCHED_TILES_PER_TASK)


class _Tile:
    """Members compared within one task. `parts` holds each member's current component id."""

    def __init__(self, rows: list[tuple], make_comparator: ComparatorFactory):
        self.group, self.block, _, self.blocks = rows[0][:4]
        nodes, components, marked, self.weights, self.payloads = list(zip(*rows))[4:]
        self.nodes = nodes
        self.parts = np.array(components)
        self.marked = np.array(marked)
        self._comparison = make_comparator(self.payloads)

    def link(self, member: int, candidates: np.ndarray) -> None:
        """Merge the member's component with the component of every matching candidate."""
        components = self.parts
        candidates = self._comparison.likely(
            member, candidates[components[candidates] != components[member]]
        )
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if self._comparison.linked(member, candidate):
                low, high = sorted((components[member], components[candidate]))
                components[components == high] = low
                candidates = candidates[components[candidates] != low]

    def link_among(self, members: np.ndarray) -> None:
        for i in range(1, len(members)):
            self.link(members[i], members[:i])


def _link_within_block(tile: _Tile) -> Iterator[tuple]:
    """Yield a block's spanning forest, keeping full rows where cross-block matching needs them."""
    members, hub = np.arange(len(tile.nodes)), _NO_HUB
    if tile.blocks > 1 and len(anchors := members[tile.marked]):
        tile.link_among(anchors)
        components, sizes = np.unique(tile.parts[anchors], return_counts=True)
        hub = int(components[sizes.argmax()])
    tile.link_among(members)
    if hub != _NO_HUB:
        tile.parts[tile.parts == tile.parts[tile.nodes.index(hub)]] = hub

    for i, (node, component) in enumerate(zip(tile.nodes, tile.parts.tolist())):
        if tile.blocks > 1 and not tile.marked[i]:
            yield node, component, tile.group, tile.block, hub, tile.weights[
                i
            ], tile.payloads[i]
        elif node != component:
            yield _make_edge_row(node, component)


def _make_edge_row(node: int, component: int) -> tuple:
    return node, component, None, None, None, None, None


def _link_unmatched(tile: _Tile) -> Iterator[tuple]:
    """Compare unmatched members against a block and yield an edge for each merged component."""
    initial_components = tile.parts.tolist()
    block_members = np.flatnonzero(~tile.marked)
    for probe in np.flatnonzero(tile.marked):
        tile.link(probe, block_members)
    for old, new in set(zip(initial_components, tile.parts.tolist())):
        if old != new:
            yield _make_edge_row(old, new)


def _partition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition and sort members so that each tile is contiguous within one partition."""
    return (
        members.select(*_TILE_KEY, "blocks", *_MEMBER_COLUMNS)
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "node")
    )


def _map_tiles(
    tiles: DataFrame,
    make_comparator: ComparatorFactory,
    process_tile: Callable[[_Tile], Iterator[tuple]],
) -> DataFrame:
    """Stream sorted tiles through `process_tile`. Most are tiny, so they share Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results, payload_bytes = [], 0
        for _, tile_rows in groupby(rows, itemgetter(0, 1, 2)):
            tile = _Tile(list(tile_rows), make_comparator)
            results += process_tile(tile)
            payload_bytes += sum(map(len, tile.payloads))
            if payload_bytes >= _BATCH_BYTES:
                yield _to_record_batch(results)
                results, payload_bytes = [], 0
        yield _to_record_batch(results)

    return tiles.mapInArrow(process_partition, from_arrow_schema(_RESULT_SCHEMA))


def _to_record_batch(results: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(results, pa.struct(_RESULT_SCHEMA))
    )
