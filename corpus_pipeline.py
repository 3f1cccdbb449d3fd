"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last only filter rows, leaving
every column unchanged. Null text is treated as empty, ids may be null or duplicated, extra columns
may have any name, and empty input produces empty output. See each operator's docstring for how it
handles ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.llm.contamination import drop_contaminated
from farelake.llm.corpus import (
    MAX_SEQUENCE_LENGTH,
    train_quality_model,
    build_sequence_chunks,
    table,
)
from farelake.llm.exact_copies import drop_exact_duplicates
from farelake.llm.near_copies import drop_near_duplicates
from farelake.llm.packing import pack_chunks
from farelake.llm.quality import drop_low_quality
from farelake.runtime import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack them into training sequences."""
    return pack_chunks(build_sequence_chunks(docs), MAX_SEQUENCE_LENGTH)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
