"""Integration tests for the jobs and the pipeline on a sample corpus."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from farelake.llm import jobs
from farelake.llm.__main__ import main
from farelake.llm.corpus import table
from farelake.llm.duckdb_sql import EXACT_DUPLICATE_REPORT_SQL
from farelake.runtime import materialize
from tests.builders import collect_rows, collect_values
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_personal_data import entity_spans
from tests.llm.test_secret_scan import pattern_spans


@pytest.fixture(scope="module")
def texts(spark, larger_data) -> dict[int, str]:
    return dict(collect_rows(table(spark, larger_data, "documents"), "doc_id", "text"))


def normalize_text(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.casefold()))


def find_contaminated_ids(spark, data_dir, texts) -> list[int]:
    items = [
        normalize_text(item)
        for item in collect_values(table(spark, data_dir, "benchmark"), "text")
    ]
    return [
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize_text(text).__contains__, items))
    ]


def test_cli_exact_duplicate_report_matches_reference_sql(spark, larger_data, tmp_path):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{larger_data}/documents.parquet").create_view(
            "documents"
        )
        expected = sorted(connection.sql(EXACT_DUPLICATE_REPORT_SQL).fetchall())
    main(
        [
            "exact_copy_report",
            "--data",
            larger_data,
            "--output",
            str(tmp_path / "groups"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "groups"))) == expected


@pytest.mark.parametrize(
    ("job", "spans_of"),
    [(jobs.secret_report, pattern_spans), (jobs.personal_data_report, entity_spans)],
)
def test_span_reports_extend_pattern_matches_without_flagging_clean_texts(
    spark, larger_data, texts, job, spans_of
):
    extra_span_count = 0
    for doc_id, *counts, digest, spans in job(spark, larger_data).collect():
        expected = [":".join(map(str, span[:3])) for span in spans_of(texts[doc_id])]
        actual = spans.split(",") if spans else []
        assert sum(counts) == len(expected) and bool(actual) == bool(expected)
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(actual)
        extra_span_count += len(actual) - len(expected)
    assert extra_span_count


def test_contamination_report_matches_documents_containing_benchmark_text(
    spark, larger_data, texts
):
    contaminated_df = jobs.contamination_report(spark, larger_data).filter(
        "contaminated"
    )
    assert (
        collect_values(contaminated_df, "doc_id")
        == find_contaminated_ids(spark, larger_data, texts)
        != []
    )


def test_page_texts_extracts_article_content(spark, larger_data):
    expected = []
    for page_id, url, page in collect_rows(table(spark, larger_data, "pages")):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(jobs.page_texts(spark, larger_data)) == expected


@pytest.mark.parametrize(
    ("job", "verdict", "label", "least_shares"),
    [
        (jobs.quality_report, "predicted", "quality", (0.9, 0.99)),
        (jobs.toxicity_report, "grade", "toxic", (0.99, 0.85)),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_labels(
    spark, samples, job, verdict, label, least_shares
):
    data_dir = str(samples / "sf0.1")
    predictions = dict(collect_rows(job(spark, data_dir), "doc_id", verdict))
    labels = collect_rows(table(spark, data_dir, "labels"), "doc_id", label)
    held_out = [
        (doc_id, value)
        for doc_id, value in labels
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    for class_id, min_recall in enumerate(least_shares):
        is_correct = [
            predictions[doc_id] == class_id
            for doc_id, value in held_out
            if value == class_id
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_pipeline_deduplicates_decontaminates_and_packs_documents(
    spark, larger_data, texts
):
    packed_df = corpus_pipeline.run(spark, larger_data)
    retained_ids = set(collect_values(packed_df, "doc_id"))
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > 0.7 * len(texts)
    )
    assert retained_ids.isdisjoint(find_contaminated_ids(spark, larger_data, texts))
    seq_lengths = [
        length for _, length in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(seq_lengths) <= 4096 and len(seq_lengths) <= sum(seq_lengths) / 4096 + 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(
    spark, larger_data, texts, name, stage
):
    labels = collect_rows(
        table(spark, larger_data, "labels").filter("quality = 1"), "doc_id"
    )
    clean_id = max(
        {doc_id for (doc_id,) in labels}
        - {*find_contaminated_ids(spark, larger_data, texts)}
    )
    for rows in ([*make_edge_case_rows(), (clean_id, texts[clean_id])], []):
        docs_df = materialize(documents(spark, rows))
        result_df = materialize(stage(spark, docs_df, larger_data))
        assert name == "packing" or result_df.dtypes == docs_df.dtypes
        assert (clean_id in collect_values(result_df, "doc_id")) == bool(rows)
