"""Language identification by kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the byte n-grams, of every length up to a limit, that two
lowercased texts share, normalized so that self-similarity is 1. The n-grams are feature-hashed into
slots, so a block of kernel values is a single matrix product. Each language gets a one-vs-rest regression
on the kernel values at a few landmark documents (the Nystroem approximation).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_position, col, get, lit, row_number

from wickline.llm import arrays, columns
from wickline.session import materialize

UNDETERMINED = "und"

_SLOT_BITS = 15
_SLOTS = 1 << _SLOT_BITS
_TEXTS_PER_BLOCK = 64
_BYTES_PER_PASS = 1 << 16
_EXAMPLES_PER_TASK = 500
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` have one row per hash slot and one column per language.

    The weights are the landmarks' n-gram features times their coefficients. Precomputing this product gives
    the same outputs as evaluating the kernel at every landmark for each text.
    """

    languages: list[str]
    longest_ngram: int
    weights: np.ndarray

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return a regression score per text and language: near 1 for the text's language and near 0 for others."""
        blocks = iter_ngram_presence_blocks(texts, self.longest_ngram)
        return np.concatenate(
            [
                block.astype(np.float32) @ self.weights * _compute_inverse_norms(block)
                for block in blocks
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        labels = [UNDETERMINED, *self.languages]
        label_ids = np.zeros(len(texts), int)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            outputs = self.outputs(texts)[has_letter]
            label_ids[has_letter], scores[has_letter] = outputs.argmax(
                axis=1
            ) + 1, outputs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_ids), pa.array(scores)], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, both computed solely from the full text.

    The prediction is ``und`` with score 0 if the text has no letters or the model has no languages.
    Ties go to the language that sorts first.
    """
    prediction = arrays.make_text_udf(model.predict, "lang_pred string, score double")(
        columns.text()
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    landmarks: int = 512,
    longest_ngram: int = 4,
    ridge: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on a seeded sample of at most ``rows_per_language`` documents per ``lang``.

    Documents with a null ``lang`` or no letters are ignored. The ``landmarks`` are split evenly across
    languages, so there must be at least one per language. Tasks compute partial sums of the normal equations.
    """
    if not 1 <= longest_ngram <= 7:
        raise ValueError("longest_ngram must be from 1 to 7")
    labelled_docs = docs.where(
        col("lang").isNotNull() & columns.text().rlike(_LETTER)
    ).select(
        col("lang").cast("string").alias("lang"),
        columns.text().alias("text"),
        columns.uniform(lit(seed), "doc_id", "text").alias("draw"),
    )
    lang_counts = dict(
        labelled_docs.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(landmarks + 1)
        .collect()
    )
    if len(lang_counts) > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks")
    if not lang_counts:
        return LanguageModel([], longest_ngram, np.zeros((_SLOTS, 0), np.float32))

    examples = _sample_training_examples(
        labelled_docs, lang_counts, rows_per_language, longest_ngram
    )
    landmark_df = examples.where(col("place") <= landmarks // len(lang_counts)).select(
        "language", "place", "ngrams"
    )
    landmark_bits = _to_packed_matrix(
        landmark_df.toArrow().sort_by(
            [("language", "ascending"), ("place", "ascending")]
        )["ngrams"]
    )
    num_landmarks = len(landmark_bits)
    num_cols = len(landmark_bits) + len(lang_counts)

    def compute_normal_equations(group: pa.Table) -> pa.Table:
        group = group.sort_by([("language", "ascending"), ("place", "ascending")])
        kernel = _compute_kernel(_to_packed_matrix(group["ngrams"]), landmark_bits)
        sums = kernel.T @ np.hstack(
            [kernel, np.eye(len(lang_counts))[group["language"].to_numpy()]]
        )
        return pa.table({"part": group["part"][:1], "sums": [sums.tobytes()]})

    group_id = (col("place") * len(lang_counts) / _EXAMPLES_PER_TASK).cast("int")
    partial_sums = (
        examples.withColumn("part", group_id)
        .groupBy("part")
        .applyInArrow(compute_normal_equations, "part int, sums binary")
    )
    ordered_rows = materialize(partial_sums).orderBy("part").toLocalIterator()
    sums = sum(
        np.frombuffer(row.sums).reshape(num_landmarks, num_cols) for row in ordered_rows
    )

    penalty = ridge * (
        _compute_kernel(landmark_bits, landmark_bits) + 1e-4 * np.eye(num_landmarks)
    )
    coefficients = np.linalg.solve(
        sums[:, :num_landmarks] + penalty, sums[:, num_landmarks:]
    )
    presence = np.unpackbits(landmark_bits, axis=1)
    weights = presence.T.astype(np.float32) @ (
        coefficients * _compute_inverse_norms(presence)
    ).astype(np.float32)
    return LanguageModel(list(lang_counts), longest_ngram, weights)


def iter_ngram_presence_blocks(
    texts: pa.Array, longest_ngram: int
) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per block of texts, where each row marks the slots that a text's n-grams hash to."""
    for block_start in range(0, len(texts), _TEXTS_PER_BLOCK):
        block = pc.utf8_lower(texts[block_start : block_start + _TEXTS_PER_BLOCK]).cast(
            pa.string()
        )
        data, offsets = arrays.byte_view(
            pc.binary_join_element_wise("", block, "", " ")
        )
        windows = arrays.uint64_windows(data)
        presence = np.zeros((len(block), _SLOTS), bool)
        for row, start, stop in zip(
            presence, offsets[:-1].tolist(), offsets[1:].tolist()
        ):
            for chunk_start in range(start, stop, _BYTES_PER_PASS):
                chunk = windows[
                    chunk_start : min(chunk_start + _BYTES_PER_PASS, stop)
                ].copy()
                for length in range(1, min(longest_ngram, stop - chunk_start) + 1):
                    row[
                        _hash_ngrams_to_slots(
                            chunk[: stop - chunk_start - length + 1], length
                        )
                    ] = True
        yield presence


def _hash_ngrams_to_slots(windows: np.ndarray, length: int) -> np.ndarray:
    """Apply multiplicative hashing to each window's first ``length`` bytes, with a leading bit marking the length."""
    ngrams = windows & np.uint64(256**length - 1) | np.uint64(256**length)
    ngrams *= np.uint64(0x9E3779B97F4A7C15)
    ngrams >>= np.uint64(64 - _SLOT_BITS)
    return ngrams.view(np.int64)


def _compute_inverse_norms(presence: np.ndarray) -> np.ndarray:
    return np.array([[max(np.count_nonzero(row), 1) ** -0.5] for row in presence])


def _compute_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise kernel between the rows of two bit-packed matrices, one chunk of slots at a time."""
    overlaps = np.zeros((len(left), len(right)))
    for left_chunk, right_chunk in zip(np.hsplit(left, 8), np.hsplit(right, 8)):
        overlaps += (
            np.unpackbits(left_chunk, axis=1).astype(np.float32)
            @ np.unpackbits(right_chunk, axis=1).astype(np.float32).T
        )
    return overlaps / np.sqrt(
        np.outer(
            np.bitwise_count(left).sum(axis=1), np.bitwise_count(right).sum(axis=1)
        )
    )


def _sample_training_examples(
    labelled_docs: DataFrame, lang_counts: dict[str, int], size: int, longest_ngram: int
) -> DataFrame:
    """Return a stratified sample with a ``language`` index, 1-based rank within it (``place``) and packed ``ngrams``."""
    fractions = lit([(1.1 * size + 100) / count for count in lang_counts.values()])
    ngrams_udf = arrays.make_text_udf(
        partial(_pack_ngram_flags, longest_ngram=longest_ngram), "binary"
    )
    return materialize(
        labelled_docs.withColumn(
            "language",
            array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1,
        )
        .where(col("draw") < get(fractions, "language"))
        .select("language", "draw", ngrams_udf("text").alias("ngrams"))
        .repartitionById(len(lang_counts), "language")
        .withColumn(
            "place", row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .where(col("place") <= size)
    )


def _pack_ngram_flags(texts: pa.Array, longest_ngram: int) -> pa.Array:
    return pa.array(
        [
            np.packbits(row).tobytes()
            for block in iter_ngram_presence_blocks(texts, longest_ngram)
            for row in block
        ]
    )


def _to_packed_matrix(ngrams: pa.ChunkedArray) -> np.ndarray:
    return arrays.byte_view(ngrams.combine_chunks())[0].reshape(-1, _SLOTS // 8)
