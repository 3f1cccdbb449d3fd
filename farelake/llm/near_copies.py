"""Near-duplicate detection with b-bit MinHash.

1. Sketch every text and collapse exact duplicates into a single node.
2. Treat nodes that share an LSH band key as candidates, and cluster those whose packed signatures
   give a high enough similarity estimate. No text is shuffled up to this point.
3. Co-locate the texts of each candidate cluster and verify edges on full shingle sets. The
   connected components of the verified edges are the duplicate clusters.

Texts are tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
forms a single shingle. A null, empty or blank text has no shingles and matches nothing. Ids need
not be unique, and null ids sort last. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from farelake.llm.columns import empty_if_null, sha256
from farelake.llm.components import connected_components
from farelake.llm.linking import filter_multi_member_groups, build_spanning_edges
from farelake.llm.minhash import (
    SKETCH_SCHEMA,
    ShingleComparator,
    SignatureComparator,
    MinHash,
)
from farelake.llm.words import apply_text_udf
from farelake.runtime import materialize, materialize_with_metrics, size_partitions

TEXTS_PER_BLOCK = 512
# A text longer than this counts as several texts towards the block size.
_BYTES_PER_WEIGHT_UNIT = 2048


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_size: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's cluster. Duplicate rows get the same result, and
    other columns are ignored. A task compares two blocks of about `block_size` texts at a time;
    the block size does not affect the result.
    """
    clusters = _cluster_texts(docs, minhash or MinHash(), block_size)
    return (
        docs.select("doc_id", _text_digest())
        .join(clusters, "digest")
        .selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles > 0, first_id, doc_id) AS component_id",
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, block_size: int = TEXTS_PER_BLOCK
) -> DataFrame:
    """Deduplicate each cluster to the row with the smallest id, preserving all columns.

    Ties between different texts with the same id are broken by the lowest digest.
    """
    clusters = _cluster_texts(docs, minhash or MinHash(), block_size)
    canonical_keys = clusters.filter("digest = first_digest").select(
        _row_key("first_id"), "n_shingles"
    )
    return (
        _deduplicate_rows(docs, struct("*").alias("row"))
        .join(canonical_keys, "key", "left")
        .filter(
            col("n_shingles").isNotNull()
            | ~empty_if_null("row.text").rlike(r"[^ \t-\r]")
        )
        .select("row.*")
    )


def _text_digest() -> Column:
    return sha256(empty_if_null("text")).alias("digest")


def _row_key(id_column: str) -> Column:
    """Build a join key from the digest and id. The id avoids skew on heavily duplicated texts."""
    return concat("digest", empty_if_null(id_column).cast("binary")).alias("key")


def _deduplicate_rows(docs: DataFrame, row: Column) -> DataFrame:
    keyed = docs.select(row, "doc_id", _text_digest()).select("row", _row_key("doc_id"))
    return keyed.dropDuplicates(["key"])


def _cluster_texts(docs: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    """Return each distinct text's `digest`, `n_shingles`, and cluster's canonical id and digest."""
    nodes, metrics = materialize_with_metrics(
        docs.select(
            "doc_id",
            "text",
            apply_text_udf(minhash.sketches, SKETCH_SCHEMA).alias("sketch"),
        )
        .select(
            "doc_id",
            "sketch",
            _text_digest(),
            octet_length(empty_if_null("text")).alias("bytes"),
        )
        .groupBy("digest", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch"))
        .select("digest", "bytes", "doc_id", "sketch.*")
        .withColumn("node", monotonically_increasing_id()),
        nodes=count("*"),
    )
    num_nodes = metrics["nodes"]
    candidate_clusters = connected_components(
        _find_candidate_edges(nodes, num_nodes, minhash, block_size)
    )
    edges = _find_verified_edges(
        docs, nodes.join(candidate_clusters, "node"), num_nodes, minhash, block_size
    )
    with_roots = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "digest", "doc_id", "n_shingles", "nvl(root, node) AS root"
    )
    clusters = materialize(size_partitions(with_roots, num_nodes))
    min_doc = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    canonical_docs = materialize(
        size_partitions(clusters.groupBy("root").agg(min_doc), num_nodes)
    )
    return clusters.join(canonical_docs, "root").selectExpr(
        "digest",
        "n_shingles",
        "first.doc_id AS first_id",
        "first.digest AS first_digest",
    )


def _find_candidate_edges(
    nodes: DataFrame, num_nodes: int, minhash: MinHash, block_size: int
) -> DataFrame:
    band_keys = nodes.filter("n_shingles > 0").select(
        "node", explode("bands").alias("group")
    )
    num_keys = num_nodes * (minhash.hashes // minhash.band_rows)
    members = filter_multi_member_groups(
        band_keys.withColumn("weight", lit(1)), num_keys, block_size
    )
    with_signatures = members.join(
        nodes.selectExpr("node", "signature AS payload"), "node"
    )
    return build_spanning_edges(
        with_signatures, partial(SignatureComparator, minhash), block_size
    )


def _find_verified_edges(
    docs: DataFrame,
    candidates: DataFrame,
    num_nodes: int,
    minhash: MinHash,
    block_size: int,
) -> DataFrame:
    weight = ceil(col("bytes") / _BYTES_PER_WEIGHT_UNIT).alias("weight")
    members = candidates.select(
        col("root").alias("group"), "node", weight, "signature", _row_key("doc_id")
    )
    with_texts = (
        filter_multi_member_groups(
            materialize(size_partitions(members, num_nodes)), num_nodes, block_size
        )
        .join(_deduplicate_rows(docs, empty_if_null("text").alias("row")), "key")
        .withColumn("payload", concat("signature", col("row").cast("binary")))
    )
    return build_spanning_edges(
        with_texts, partial(ShingleComparator, minhash), block_size
    )
