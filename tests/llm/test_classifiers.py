"""Test the quality and severity models on held-out data. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from farelake.llm.fitting import sample_labelled_docs, minimise
from farelake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from farelake.llm.toxicity import fit_severity_model, predict_severity
from tests.builders import collect_rows, collect_values
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)

INSULTS = [[], ["silly", "daft"], ["nitwit", "oaf"], ["scoundrel", "wretch"]]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def test_optimiser_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (x - 1) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimise(rosenbrock, np.array([-1.2, 1.0])) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_sampling_respects_limit_and_handles_null_and_conflicting_labels(spark):
    docs_df = documents(spark, [(1, None), (2, "b"), (2, "a"), (3, "c"), (None, "d")])
    labels_df = make_labels_df(
        spark, [(1, 0), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)]
    )
    assert collect_rows(
        sample_labelled_docs(docs_df, labels_df, 2), "text", "label"
    ) == [("", 0), ("a", 1)]
    assert sample_labelled_docs(docs_df, labels_df, 1).count() == 1


def test_quality_model_generalises_and_scores_full_text(spark):
    def make_text(n: int, word_count: int = 150) -> str:
        low_quality_texts = [
            "!! ".join(words(n, word_count)).upper(),
            " ".join(words(n, 3) * (word_count // 3)),
        ]
        return generate_text(n, word_count) if n % 2 else low_quality_texts[n % 4 // 2]

    docs_df = documents(spark, ((n, make_text(n)) for n in range(400)))
    model = fit_quality_model(
        docs_df, make_labels_df(spark, ((n, n % 2) for n in range(300)))
    )
    held_out_df = docs_df.filter("doc_id >= 300")
    assert collect_values(drop_low_quality(held_out_df, model), "doc_id") == list(
        range(301, 400, 2)
    )

    noisy_suffix_row = (7, f"{generate_text('start', 500)} {make_text(0, 20_000)}")
    scores = collect_rows(
        score_quality(
            documents(spark, [*make_edge_case_rows(), noisy_suffix_row]), model
        )
    )
    assert [n for n, _ in scores] == [*EDGE_CASE_IDS, 7] and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2] == dict(scores)[3] < 0.3
    assert dict(scores)[4] > 0.9 > 0.3 > dict(scores)[7]
    assert score_quality(documents(spark, []), model).count() == 0


def test_quality_model_handles_few_or_no_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    untrained_model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert set(collect_values(score_quality(docs_df, untrained_model), "score")) == {
        0.5
    }
    positive_only_model = fit_quality_model(
        docs_df, make_labels_df(spark, [(4, 1), (5, 1), (6, 1)]), max_bytes=9999
    )
    assert sum(map(len, positive_only_model.dictionaries)) < 9999
    assert (
        drop_low_quality(docs_df.filter("doc_id >= 5"), positive_only_model).count()
        == 4
    )


def test_severity_model_predicts_four_ordinal_grades(spark):
    rng = random.Random(7)
    texts = [
        " ".join([generate_text(n), *rng.sample(INSULTS[n % 4], n % 4 > 0)])
        for n in range(800)
    ]
    docs_df = documents(spark, enumerate(texts))
    model = fit_severity_model(
        docs_df, make_labels_df(spark, ((n, n % 4) for n in range(600)))
    )
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    for n, severity, grade, is_toxic, probabilities in predict_severity(
        docs_df, model
    ).collect()[600:]:
        assert (grade, is_toxic) == (n % 4, n % 4 > 0) and severity == pytest.approx(
            n % 4, abs=0.3
        )
        assert sum(probabilities) == pytest.approx(1)
        assert severity == pytest.approx(np.arange(4) @ probabilities)

    padded_insult_row = (7, f"{generate_text('padding', 2000)} WRETCH!!")
    predictions_df = predict_severity(
        documents(
            spark,
            [*make_edge_case_rows()[:3], *make_edge_case_rows()[4:], padded_insult_row],
        ),
        model,
    )
    assert collect_rows(predictions_df, "doc_id", "grade") == [
        *((n, 0) for n in EDGE_CASE_IDS if n != 4),
        (7, 3),
    ]
    assert (
        not predict_severity(documents(spark, [(1, "kind words " * 200_000)]), model)
        .first()
        .toxic
    )
    assert predict_severity(documents(spark, []), model).count() == 0


def test_stem_features_detect_unseen_insult_variants(spark):
    def make_text(n: int) -> str:
        return f"{generate_text(n)} {'rascal' if n % 4 == 0 else 'rascette'}{n}"

    docs_df = documents(spark, ((n, make_text(n)) for n in range(400)))
    labels_df = make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(300)))
    for stem_bytes, expected_ids in (((4, 6), range(300, 400, 4)), ((), [])):
        model = fit_severity_model(docs_df, labels_df, stem_bytes=stem_bytes)
        predictions_df = predict_severity(docs_df.filter("doc_id >= 300"), model)
        assert collect_values(predictions_df.filter("toxic"), "doc_id") == list(
            expected_ids
        )
    with pytest.raises(ValueError, match="stem"):
        fit_severity_model(docs_df, labels_df, stem_bytes=(8,))


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(5, 2), (6, 2)], 2)])
def test_severity_model_handles_single_grade_or_no_labels(spark, labels, grade):
    docs_df = documents(spark, make_edge_case_rows())
    predictions_df = predict_severity(
        docs_df, fit_severity_model(docs_df, make_labels_df(spark, labels))
    )
    assert collect_rows(predictions_df, "doc_id", "severity", "grade") == [
        (n, grade, grade) for n in EDGE_CASE_IDS
    ]
