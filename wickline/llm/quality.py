"""Document quality scoring with an additive model over full-text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from wickline.llm import arrays, columns
from wickline.llm.additive import AdditiveModel, fit_additive_model

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, seed: int = 0
) -> AdditiveModel:
    """Fit a model on a seeded sample of at most ``max_rows`` documents that have a ``quality`` in ``labels``.

    Null ids and labels other than 0 and 1 are ignored; multiple labels for a ``doc_id`` are averaged.
    With no labels the model scores everything 0.5. Only the sample's features are collected to the driver.
    """
    doc_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_labels = doc_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = columns.bounded_sample(doc_labels, max_rows, lit(seed), "doc_id")
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            arrays.make_text_udf(_build_feature_lists, "array<double>")(
                columns.text()
            ).alias("features"),
            "label",
            "doc_id",
        )
        .orderBy(xxhash64("doc_id", "features"))
        .limit(max_rows)
        .toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(get_feature_names()))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that ``text`` is labelled 1. A null text is scored as an empty string."""
    return arrays.make_text_udf(
        lambda texts: pa.array(model.probability(_build_feature_matrix(texts))),
        "double",
    )(columns.text())


def get_feature_names() -> list[str]:
    """Return the feature names, ordered by the feature indices used in the model's terms."""
    return list(extract_text_features(pa.array([""])))


def extract_text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line statistics for each text. A ratio with a zero denominator is 0."""
    data, offsets = arrays.byte_view(texts)
    return (
        _extract_byte_features(data, offsets)
        | _extract_word_features(data, offsets)
        | _extract_line_features(data, offsets)
    )


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts).values()))


def _build_feature_lists(texts: pa.Array) -> pa.Array:
    matrix = _build_feature_matrix(texts)
    return arrays.make_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _extract_byte_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    frequencies = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    features = {
        f"{name}_share": frequencies[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(
            frequencies * np.log2(np.where(byte_counts, frequencies, 1))
        ).sum(axis=1)
    }


def _extract_word_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    starts, lengths, word_counts = arrays.find_word_spans(data, offsets)
    word_hashes = arrays.hash_spans(data, starts, lengths)
    text_ids = arrays.counts_to_group_ids(word_counts)
    _, term_text_ids, term_counts = arrays.value_counts_by_group(
        word_hashes, word_counts
    )

    def average_per_word(
        group_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(word_counts)) / np.maximum(
            word_counts, 1
        )

    return {
        "words": word_counts,
        "mean_word_bytes": average_per_word(text_ids, lengths),
        "short_word_share": average_per_word(text_ids, lengths <= _SHORT_WORD_BYTES),
        "distinct_word_share": average_per_word(term_text_ids),
        "equal_word_chance": average_per_word(
            term_text_ids, term_counts * (term_counts - 1)
        )
        / np.maximum(word_counts - 1, 1),
        "stutter_share": average_per_word(
            text_ids[1:],
            (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1]),
        ),
    }


def _extract_line_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    starts = line_offsets[:-1]
    line_counts = np.diff(np.searchsorted(line_offsets, offsets))
    lengths = np.diff(line_offsets) - (data[line_offsets[1:] - 1] == ord("\n"))
    _, text_ids, occurrences = arrays.value_counts_by_group(
        arrays.hash_spans(data, starts, lengths), line_counts
    )
    denominator = np.maximum(line_counts, 1)
    return {
        "mean_line_bytes": np.diff(offsets) / denominator,
        "repeated_line_share": np.bincount(text_ids, occurrences - 1, len(line_counts))
        / denominator,
    }
