import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tests.llm.support import documents
from tests.support import assert_same_rows
from wickline.llm import columns, shared_keys


def test_finds_shared_keys_within_and_across_slices_ignoring_duplicate_texts(
    spark, monkeypatch
):
    def extract_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = pc.split_pattern(texts, " ")
        keys = words.flatten().cast(pa.int64()).to_numpy()
        return words.value_parent_indices().to_numpy(), keys, keys % 7

    monkeypatch.setattr(shared_keys, "_SLICE_BYTES", 40)
    monkeypatch.setattr(shared_keys, "_KEYS_PER_GROUP", 2)
    docs = documents(
        spark,
        [(n, f"0 {100 + n // 2} {1000 + n}") for n in range(100)]
        + [(0, "2000 2001")] * 50,
    )
    shared_keys_df = shared_keys.find_shared_keys(
        docs, extract_keys, keys_per_byte=0.001
    )

    keyed_df = docs.select(columns.text_key().alias("text_key"), "text")
    keyed_df = keyed_df.selectExpr(
        "explode(CAST(split(text, ' ') AS array<long>)) AS key", "text_key"
    )
    assert_same_rows(
        shared_keys_df.distinct(),
        keyed_df.where("key < 1000").selectExpr("*", "key % 7"),
    )
