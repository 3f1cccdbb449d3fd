"""Loaders and shared settings for a corpus directory of `<name>.parquet` tables.

- `documents`: `doc_id`, `text` and any additional columns
- `labels`: `doc_id`, `quality` and `toxic`, for a subset of the documents
- `benchmark`: `item_id` and `text`
- `pages`: `page_id`, `url` and `html`
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from farelake.llm.quality import QualityModel, fit_quality_model
from farelake.llm.tokens import tokenize_into_chunks

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MAX_SEQUENCE_LENGTH = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split. Null ids are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load `doc_id` and `label` for the training split, taking the label from `label_col`."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the corpus's labelled documents."""
    labels = load_training_labels(spark, data_dir, "quality")
    return fit_quality_model(table(spark, data_dir, "documents"), labels)


def build_sequence_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with an `ids_crc32` checksum.

    `tokenizer_dir` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = tokenize_into_chunks(
        docs, path, EOS_TOKEN_ID, MAX_SEQUENCE_LENGTH, by_word=True
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))
