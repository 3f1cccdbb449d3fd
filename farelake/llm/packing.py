"""Bin-pack document chunks into as few training sequences as possible.

Chunks are hash-partitioned into shards of bounded size, each reflecting the corpus's length
distribution. Each shard is solved by an island-model grouping genetic algorithm, with islands in
separate tasks. Between epochs, a shuffle migrates each island's best packing to the next island in
the ring. The search uses only chunk lengths and is seeded, so task retries are deterministic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.genetic import Island
from farelake.runtime import materialize, get_shuffle_partitions

_ISLAND_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "migrant": pa.bool_(),
        "numbers": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "packings": pa.list_(pa.list_(pa.int32())),
    }
)
_PLACEMENT_SCHEMA = "number long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. Each island generates `children` packings per epoch."""

    shard_pieces: int = 8192
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 60


def pack_chunks(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, leaving no gaps within a sequence.

    `length` must be between 1 and `capacity`. Existing `sequence_id` and `offset` columns are
    replaced, and all others are preserved. Duplicate rows are packed individually. Empty input
    produces empty output.
    """
    rows = chunks.drop("sequence_id", "offset").select(struct("*").alias("row"))
    with_ids = materialize(rows.withColumn("number", monotonically_increasing_id()))
    items = with_ids.select("number", col("row.length").cast("long").alias("length"))
    num_chunks, num_valid = items.agg(
        count("*"), count_if(items.length.between(1, capacity))
    ).first()
    if num_valid < num_chunks:
        raise ValueError(
            f"{num_chunks - num_valid} pieces have no length from 1 to {capacity}."
        )

    num_shards = max(-(-num_chunks // config.shard_pieces), 1)
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    islands = (
        items.groupBy(pmod(xxhash64("number"), lit(num_shards)).alias("shard"))
        .agg(sort_array(collect_list(struct("length", "number"))).alias("items"))
        .selectExpr(
            "shard",
            f"explode(sequence(0, {config.islands - 1})) AS island",
            "false AS migrant",
            "items.number AS numbers",
            "items.length AS lengths",
            "CAST(array() AS array<array<int>>) AS packings",
        )
    )
    for epoch in range(config.epochs):
        by_island = islands.repartition(num_partitions, "shard", "island").groupBy(
            "shard", "island"
        )
        islands = by_island.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), from_arrow_schema(_ISLAND_SCHEMA)
        )

    placements = islands.groupBy("shard").applyInArrow(
        _make_placement_fn(capacity), _PLACEMENT_SCHEMA
    )
    return with_ids.join(placements, "number").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate chunks by `sequence_id` into `length`, `ids`, `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), chunks)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _extract_packings(table: pa.Table) -> list[np.ndarray]:
    return [
        packing.values.to_numpy()
        for packings in table["packings"]
        for packing in packings
    ]


def _make_epoch_fn(epoch: int, capacity: int, config: EvolutionConfig):
    """Build a function that evolves an island and its incoming migrant for one epoch.

    The final epoch emits only the island's best packing.
    """

    def evolve(table: pa.Table) -> pa.Table:
        table = table.sort_by("migrant")
        shard, island = (table[name][0].as_py() for name in ("shard", "island"))
        chunk_ids, lengths = (
            table[name][0].values.to_numpy() for name in ("numbers", "lengths")
        )
        solver = Island(lengths, capacity, seed=(shard, island, epoch))
        packings = _extract_packings(table) or solver.founders(config.population)
        packings = solver.evolve(packings, config.population, config.children)

        island_fields = shard, island, False, chunk_ids, lengths
        migrant_fields = shard, (island + 1) % config.islands, True, None, None
        if epoch + 1 < config.epochs:
            rows = [(*island_fields, packings), (*migrant_fields, packings[:1])]
        else:
            rows = [(*island_fields, packings[:1])]
        return pa.table(list(map(list, zip(*rows))), schema=_ISLAND_SCHEMA)

    return evolve


def _make_placement_fn(capacity: int):
    """Build a function that places a shard's chunks using the best packing across its islands."""

    def place_chunks(islands: pa.Table) -> pa.Table:
        lengths = islands["lengths"][0].values.to_numpy()
        cost_fn = Island(lengths, capacity, seed=[0]).cost
        packing = min(_extract_packings(islands.sort_by("island")), key=cost_fn)
        order = packing.argsort(kind="stable")
        bins = packing[order]
        starts = np.cumsum(lengths[order]) - lengths[order]
        return pa.table(
            {
                "number": islands["numbers"][0].values.take(order),
                "sequence_id": (islands["shard"][0].as_py() << 32)
                + bins.astype(np.int64),
                "offset": starts - starts[np.searchsorted(bins, bins)],
            }
        )

    return place_chunks
