"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

Misra-Gries summaries identify candidate heavy-hitter digests, and an exact count verifies them.
Their retained ids are broadcast, so their duplicates are resolved map-side. All other digests are
rare enough for a regular shuffle. Only built-in functions are used.

Texts must match exactly, with null treated as empty. The largest `doc_id` in each duplicate group
is kept, and a null id is kept only if the group has no other. Ids need not be unique. Empty input
gives empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    get,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from farelake.llm.columns import let, empty_if_null, sha256
from farelake.runtime import materialize

DEFAULT_NUM_COUNTERS = 4096
_ROWS_PER_COUNTER = 32


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's SHA-256 `digest` per row.

    Duplicate rows are each counted and get the same result. Other columns are ignored. At most
    `counters` rows are broadcast, and no shuffled group exceeds 1 / `counters` of the rows.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    joined = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.max("doc_id").over(window),
            "group_size": F.count("*").over(window),
        }
    )
    resolved = joined.filter("group_size IS NOT NULL").unionByName(infrequent)
    return resolved.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one row per distinct text, even for fully identical rows, with columns unchanged."""
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select("doc_id", _text_digest())), counters
    )
    row_num = row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    )
    return (
        docs.select(struct("*").alias("row"), "doc_id", _text_digest())
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR doc_id <=> keep_id")
        .select("row", row_num.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Find duplicated digests that occur in more than n / (counters + 1) rows.

    Returns `digest`, `keep_id` and `group_size`. The result is materialized so that every consumer
    sees the same digests, even if tasks are retried.
    """
    keyed = digests.withColumn("key", xxhash64("digest"))
    candidates = _misra_gries(keyed.select("key"), counters)
    return materialize(
        keyed.join(broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def _text_digest() -> Column:
    return sha256(empty_if_null("text")).alias("digest")


def _misra_gries(keys: DataFrame, counters: int) -> DataFrame:
    """Return at most `counters` keys, including every key in more than n / (counters + 1) rows.

    Each bounded block of rows is summarised independently. Summaries are merged by summing their
    counters and keeping the largest, which preserves the guarantee (Agarwal et al., Mergeable
    Summaries).
    """
    block_id = expr(f"monotonically_increasing_id() div {counters * _ROWS_PER_COUNTER}")
    blocks = keys.withColumn("block", block_id).groupBy("block")
    summaries = blocks.agg(sort_array(collect_list("key")).alias("keys")).select(
        inline(_decrement_counters(_run_length_encode(col("keys")), counters))
    )
    merged = summaries.groupBy("key").agg(F.sum("count").alias("count"))
    return merged.orderBy(desc("count"), "key").limit(counters).select("key")


def _run_length_encode(keys: Column) -> Column:
    """Run-length encode a sorted array as (`count`, `key`) structs."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            count = end - coalesce(get(run_ends, i - 1), lit(0))
            return struct(count.alias("count"), keys[end - 1].alias("key"))

        return transform(run_ends, encode_run)

    positions = sequence(lit(1), size(keys))
    return let(
        F.filter(positions, lambda i: ~keys[i - 1].eqNullSafe(get(keys, i))),
        encode_runs,
    )


def _decrement_counters(counts: Column, counters: int) -> Column:
    """Decrement all counts equally so that at most `counters` stay positive, and drop the rest."""

    def decrement(ranked: Column) -> Column:
        cutoff = coalesce(get(ranked, counters)["count"], lit(0))
        retained = F.filter(ranked, lambda x: x["count"] > cutoff)
        return transform(retained, lambda x: x.withField("count", x["count"] - cutoff))

    return let(sort_array(counts, asc=False), decrement)
