import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm import quality, queries
from wickline.llm.additive import fit_additive_model

LABELS_SCHEMA = "doc_id long, quality int"


def test_main_effects_fit_nonlinearity_but_interactions_require_pairwise_terms():
    features = np.random.default_rng(1).uniform(-1, 1, (4000, 4))
    nonlinear_labels = np.abs(features[:, 0]) < 0.5
    interaction_labels = features[:, 1] * features[:, 3] > 0

    def held_out_accuracy(labels: np.ndarray, num_pairs: int) -> float:
        model = fit_additive_model(
            features[:3000], labels[:3000].astype(float), num_pairs
        )
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert held_out_accuracy(nonlinear_labels, num_pairs=0) > 0.98
    assert held_out_accuracy(interaction_labels, num_pairs=0) < 0.6
    assert held_out_accuracy(interaction_labels, num_pairs=1) > 0.95


def test_text_features_are_independent_of_adjacent_rows():
    features = quality.extract_text_features(
        pa.array(["go", "go go\nSTOP!\ngo go", "", "go"])
    )
    expected = {
        "upper_case_share": 4 / 17,
        "exclamation_share": 1 / 17,
        "words": 5,
        "mean_word_bytes": 13 / 5,
        "distinct_word_share": 2 / 5,
        "equal_word_chance": 12 / 20,
        "stutter_share": 2 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert {name: features[name][1] for name in expected} == pytest.approx(expected)
    assert all(
        values[0] == values[3] and values[2] == 0 for values in features.values()
    )


def test_model_trained_on_bounded_sample_detects_low_quality_text_and_trailing_spam(
    spark,
):
    # The low-quality examples are synthetic: all-caps text and a single repeated word.
    texts = [
        [
            generate_text(n, 60),
            generate_text(n, 60).upper(),
            generate_text(n, 40),
            f"{generate_text(n, 1)} " * 50,
        ][n % 4]
        for n in range(400)
    ]
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(300)], LABELS_SCHEMA)
    model = quality.train_quality_model(
        documents(spark, list(enumerate(texts))), labels, max_rows=120
    )
    test_docs = documents(
        spark,
        [*enumerate(texts[300:]), (101, generate_text(0, 2000) + " spam" * 300_000)],
    )
    scores = collect_rows(test_docs.select("doc_id", quality.quality_score(model)))
    assert all(
        (score >= queries.QUALITY_THRESHOLD) == (doc_id % 2 == 0)
        for doc_id, score in scores
    )


@pytest.mark.parametrize(
    "labels",
    [
        [(1, 0), (20, 1), (20, 0), (30, 1), (None, 1), (6, None), (7, 5), (999, 0)],
        [(20, 1)],
        [],
    ],
)
def test_handles_edge_case_documents_and_labels(spark, labels):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    model = quality.train_quality_model(
        docs, with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    scores = collect_rows(docs.select("doc_id", quality.quality_score(model)))
    assert len(scores) == len(make_edge_case_documents())
    assert all(0 <= score <= 1 if labels else score == 0.5 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]


def test_handles_empty_corpus(spark):
    docs = documents(spark, [])
    model = quality.train_quality_model(
        docs, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert docs.select(quality.quality_score(model)).collect() == []


def test_report_is_accurate_on_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    labels = queries.read_corpus_table(spark, large_dir, "labels")
    report = queries.quality_scores(spark, large_dir)
    pass_rate_by_label = dict(
        report.where("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .avg("predicted")
        .collect()
    )
    assert pass_rate_by_label[1] >= 0.98 and pass_rate_by_label[0] <= 0.05

    flipped_labels = labels.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    queries.read_corpus_table(spark, large_dir).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), report)
