import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm import language, queries

# Synthetic languages with different letter frequencies.
ALPHABETS_BY_LANGUAGE = {"north": "aaabbcdke", "south": "aeeeddckb", "east": "абвгде"}


def make_corpus(ids: range, num_words: int) -> list[tuple]:
    languages = ["north"] * 8 + ["south", "east"]
    return [
        (
            n,
            generate_text(n, num_words, ALPHABETS_BY_LANGUAGE[languages[n % 10]]),
            languages[n % 10],
        )
        for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (1, "unlabelled", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_corpus(range(400), 60) + invalid_rows, "lang")
    )
    return language.train_language_model(docs, rows_per_language=30, landmarks=30)


def test_feature_dot_products_count_shared_ngrams(monkeypatch):
    monkeypatch.setattr(language, "_BYTES_PER_PASS", 5)
    texts = ["Banana band", "bandana É", "", "é"]
    padded = [f" {text.lower()} ".encode() for text in texts]
    ngrams = [
        {data[i : i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}
        for data in padded
    ]
    features = np.vstack(
        list(language.iter_ngram_presence_blocks(pa.array(texts), 3))
    ).astype(int)
    assert (features @ features.T).tolist() == [
        [len(left & right) for right in ngrams] for left in ngrams
    ]


def test_matches_kernel_ridge_regression_when_all_documents_are_landmarks(spark):
    train_rows = make_corpus(range(20), 20)
    test_rows = make_corpus(range(20, 30), 20)
    fitted_model = language.train_language_model(
        documents(spark, train_rows, "lang"), ridge=0.5
    )
    features = np.vstack(
        list(
            language.iter_ngram_presence_blocks(
                pa.array([row[1] for row in train_rows + test_rows]), 4
            )
        )
    ).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    kernel = features @ features[:20].T
    targets = [
        [row[2] == name for name in fitted_model.languages] for row in train_rows
    ]
    expected = kernel[20:] @ np.linalg.solve(kernel[:20] + 0.5 * np.eye(20), targets)
    assert fitted_model.outputs(
        pa.array([row[1] for row in test_rows])
    ) == pytest.approx(expected, abs=1e-3)


def test_identifies_rare_and_common_languages_in_unseen_documents(spark, model):
    mixed_language_row = (
        0,
        generate_text(1, 20, ALPHABETS_BY_LANGUAGE["north"])
        + " " * 200_000
        + generate_text(2, 2000, ALPHABETS_BY_LANGUAGE["east"]),
        "east",
    )
    result = language.identify_languages(
        documents(
            spark, [*make_corpus(range(400, 600), 60), mixed_language_row], "lang"
        ),
        model,
    )
    assert model.languages == sorted(ALPHABETS_BY_LANGUAGE)
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1
        for row in result.drop("text").collect()
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), (0, "1 ½ 🙂")])
    )
    result = language.identify_languages(docs, model)
    assert_columns_preserved(result, "score")
    rows = collect_rows(result.select("text", "lang_pred", "score"))
    assert len(rows) == len(make_edge_case_documents()) + 1
    for text, predicted, score in rows:
        assert (
            (predicted in ALPHABETS_BY_LANGUAGE)
            if any(map(str.isalpha, text or ""))
            else (predicted, score) == ("und", 0)
        )
        assert 0 <= score <= 1


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language.train_language_model(documents(spark, [], "lang"))
    assert_same_rows(
        language.identify_languages(documents(spark, [(1, "word")]), empty_model),
        [(1, "word", "und", 0.0)],
    )
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )


def test_raises_when_languages_outnumber_landmarks(spark):
    with pytest.raises(ValueError, match="more languages"):
        language.train_language_model(
            documents(spark, make_corpus(range(10), 5), "lang"), landmarks=2
        )


def test_report_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, sample_dir)
    masked_df = docs.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 5 = 0, 'hidden', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        queries.predicted_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(rows) > 100
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
