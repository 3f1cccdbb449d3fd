"""Job entry points that run each operator over a full table in a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    length,
    lower,
    sha2,
    size,
)

from farelake.llm.contamination import find_leaks
from farelake.llm.corpus import (
    MAX_SEQUENCE_LENGTH,
    is_held_out,
    train_quality_model,
    build_sequence_chunks,
    table,
    load_training_labels,
)
from farelake.llm.exact_copies import find_exact_duplicates
from farelake.llm.main_text import extract_main_text, infer_wrappers
from farelake.llm.minhash import MinHash
from farelake.llm.near_copies import find_near_duplicates
from farelake.llm.packing import pack_chunks
from farelake.llm.personal_data import ENTITY_KINDS, sanitise
from farelake.llm.quality import MIN_SCORE, score_quality
from farelake.llm.secret_scan import PATTERN_KINDS, scan_secrets
from farelake.llm.spans import format_spans
from farelake.llm.toxicity import fit_severity_model, predict_severity
from farelake.runtime import ensure_parallelism


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id retained from each document's exact duplicates, and its text's SHA-256."""
    groups = find_exact_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report near-duplicate clusters, linking documents that share 80% of their word bigrams."""
    return find_near_duplicates(
        ensure_parallelism(table(spark, data_dir, "documents")),
        MinHash(shingle_words=2),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    return _build_span_report(
        scan_secrets(table(spark, data_dir, "documents")), PATTERN_KINDS
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched items and minimum edit distance."""
    docs = ensure_parallelism(table(spark, data_dir, "documents"))
    return find_leaks(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        array_distinct("leaks.item_id").alias("item_ids"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document contains PII or terms that reveal it, without exposing them."""
    return _build_span_report(
        sanitise(table(spark, data_dir, "documents")), ENTITY_KINDS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = ensure_parallelism(table(spark, data_dir, "pages"))
    texts = extract_main_text(pages, infer_wrappers(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score, predicted label and holdout flag."""
    docs = ensure_parallelism(table(spark, data_dir, "documents"))
    return score_quality(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity and grade on the `labels.toxic` scale."""
    docs = table(spark, data_dir, "documents")
    model = fit_severity_model(docs, load_training_labels(spark, data_dir, "toxic"))
    return predict_severity(ensure_parallelism(docs), model).select(
        "doc_id", "toxic", "grade", "severity"
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset of each document chunk, omitting its token ids."""
    chunks = build_sequence_chunks(
        ensure_parallelism(table(spark, data_dir, "documents"))
    )
    return pack_chunks(chunks.drop("ids"), MAX_SEQUENCE_LENGTH)


def _build_span_report(
    detections: DataFrame, pattern_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the pattern-matched spans, plus all spans formatted as text."""

    def filter_spans(*kinds: str):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
