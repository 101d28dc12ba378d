"""Find the few hashed keys, out of the many that each text produces, that also occur in a different text."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from wickline.llm import arrays, columns
from wickline.llm.steps import settle
from wickline.session import shuffle_partitions

# Takes texts and returns three parallel arrays with one entry per key: the text's index, the key and a tag.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

_POSTING = np.dtype([("key", "i8"), ("text_key", "i8"), ("tag", "i4")])
_WITNESS = -1
_SLICE_BYTES = 2 << 20
_KEYS_PER_GROUP = 1_000_000


def find_shared_keys(
    docs: DataFrame, extract_keys: KeyExtractor, keys_per_byte: float
) -> DataFrame:
    """Return a materialized table of every ``key`` in two or more distinct texts, with each ``text_key`` and ``tag``.

    A tag is a non-negative integer that is passed through. A duplicated text may be listed twice for a key.
    ``keys_per_byte`` is a rough estimate used to size the tasks.

    Postings are partitioned by key. A key already shared within a slice of texts sends only a sentinel
    (``_WITNESS``) to its group, and its postings are partitioned by text instead, so hot keys cause no skew.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = max(
        4 * shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes * keys_per_byte / _KEYS_PER_GROUP),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(
                arrays.byte_view(batch["text"])[1], _SLICE_BYTES
            ):
                yield from _partition_postings(
                    _build_postings(batch[row_slice], extract_keys), num_groups
                )

    # Sorting makes duplicates adjacent, and ensures a retried task produces the same slices and partitioning.
    texts = docs.select(
        columns.text_key().alias("text_key"), columns.text().alias("text")
    )
    return settle(
        texts.sortWithinPartitions("text_key")
        .mapInArrow(emit_postings, "group long, records binary, is_shared boolean")
        .groupBy("group")
        .applyInArrow(_merge_postings, "key long, text_key long, tag int")
    )


def _build_postings(batch: pa.RecordBatch, extract_keys: KeyExtractor) -> np.ndarray:
    encoded_texts = batch["text"].dictionary_encode()
    text_keys = np.empty(len(encoded_texts.dictionary), np.int64)
    text_keys[encoded_texts.indices.to_numpy()] = batch["text_key"].to_numpy()
    text_indices, keys, tags = extract_keys(encoded_texts.dictionary)
    postings = np.empty(len(keys), _POSTING)
    postings["key"], postings["text_key"], postings["tag"] = (
        keys.view(np.int64),
        text_keys[text_indices],
        tags,
    )
    return postings


def _partition_postings(
    postings: np.ndarray, num_groups: int
) -> Iterator[pa.RecordBatch]:
    is_shared = _is_shared(postings)
    shared_postings = postings[is_shared]
    sentinels = shared_postings[np.unique(shared_postings["key"], return_index=True)[1]]
    sentinels["text_key"] = sentinels["tag"] = _WITNESS
    keyed_postings = np.concatenate([postings[~is_shared], sentinels])
    for records, partition_field in (
        (keyed_postings, "key"),
        (shared_postings, "text_key"),
    ):
        batch = arrays.serialize_by_group(
            records, records[partition_field] % num_groups
        )
        yield batch.append_column(
            "is_shared", pa.repeat(records is shared_postings, len(batch))
        )


def _is_shared(postings: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(postings["key"])
    candidates = np.flatnonzero(
        arrays.is_in(
            postings["key"], sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
        )
    )
    candidates = candidates[np.argsort(postings["key"][candidates])]
    run_offsets = arrays.find_run_offsets(postings["key"][candidates])
    text_keys = postings["text_key"][candidates]
    has_multiple_texts = np.minimum.reduceat(
        text_keys, run_offsets[:-1]
    ) != np.maximum.reduceat(text_keys, run_offsets[:-1])
    is_shared = np.zeros(len(postings), bool)
    is_shared[candidates] = np.repeat(has_multiple_texts, np.diff(run_offsets))
    return is_shared


def _deduplicate_postings(postings: np.ndarray) -> pa.Table:
    table = pa.table({name: postings[name] for name in _POSTING.names})
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _merge_postings(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a group's shared postings.

    Every slice may send the same sentinel or posting, so the buffer is deduplicated whenever it exceeds its limit.
    """
    buffer = np.empty(0, _POSTING)
    buffer_limit = 2 * _KEYS_PER_GROUP
    for batch in parcels:
        is_shared = batch["is_shared"].to_numpy(zero_copy_only=False)
        yield from _deduplicate_postings(
            arrays.deserialize_records(batch["records"].filter(is_shared), _POSTING)
        ).to_batches()
        buffer = np.concatenate(
            [
                buffer,
                arrays.deserialize_records(
                    batch["records"].filter(~is_shared), _POSTING
                ),
            ]
        )
        if len(buffer) > buffer_limit:
            buffer = np.unique(buffer)
            buffer_limit = max(buffer_limit, 2 * len(buffer))
    yield from _deduplicate_postings(
        buffer[_is_shared(buffer) & (buffer["tag"] != _WITNESS)]
    ).to_batches()
