"""Exact substring deduplication across documents, using a column-wise suffix sort.

1. Split the texts into fragments by anchor. Identical byte windows share an anchor, so a fragment whose
   anchor appears in no other text has no duplicates and is not shuffled.
2. Partition the remaining fragments by anchor into small collections, keeping only the earliest document's
   copies of identical fragments. Windows of a hot anchor are partitioned individually by their own hash.
3. Extend each collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array by one byte
   per fragment per iteration. Each pass runs several iterations and reads and writes this state sequentially
   in shared storage.
4. Scan the LCP array once to group identical windows and find the earliest document containing each. Then
   remove from each text the shuffled windows that first occur in another document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    when,
)

from wickline.llm import arrays, columns
from wickline.llm.collection_bwt import BLANK_BYTE, STATE_SCHEMA, CollectionBwt
from wickline.llm.fragments import MAX_WINDOWS, Fragmenter, Fragments
from wickline.llm.shared_keys import find_shared_keys
from wickline.llm.steps import releasing_shuffles, settle
from wickline.operators.skew import lookup_join
from wickline.session import resolve_output_dir
from wickline.sources.files import Folder

_OCCURRENCE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("text_key", "i8"), ("start", "i4"), ("windows", "u1")]
)
_COLLECTION_SCHEMA = f"holders binary, strings binary, {STATE_SCHEMA}"
_RESULT_SCHEMA = "kept binary, spans array<struct<start: long, stop: long>>"
_SLICE_BYTES = 2 << 20
# Collections are small enough to fit in the CPU cache, so several are shuffled as one group.
_COLLECTIONS_PER_GROUP = 16
# Each collection is a large row, so the Parquet writer must check its buffer size every few rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 4,
}


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    collection_size: int = 4096,
    columns_per_pass: int = 32,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller ``doc_id``.

    Matches are found in the original input, and repeats within one document are ignored. Adds ``n_bytes``
    (the UTF-8 input length), ``spans`` (the maximal removed ranges, as ``start`` and ``stop`` byte offsets)
    and ``kept`` (the remaining bytes). ``text`` is replaced by those bytes, with U+FFFD for partial characters.

    Rows with the same id are not deduplicated against each other. Rows with a null id are excluded from matching.
    ``collection_size`` is the number of fragments sorted together; it does not affect the result.
    """
    if not 1 <= min_bytes <= 60_000 or min(collection_size, columns_per_pass) < 1:
        raise ValueError(
            "min_bytes must be from 1 to 60,000, and the sizes must be positive"
        )
    cutter = Fragmenter(min_bytes)
    rows = columns.pack_non_text_columns(
        docs, doc_id=col("doc_id").cast("long"), text_key=columns.text_key()
    )
    texts = rows.where("doc_id IS NOT NULL").drop("row")

    originals = settle(
        texts.groupBy(columns.text_digest(), "text_key")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "text_key", lit(True).alias("is_original"))
        .join(_find_shared_anchors(texts, cutter, collection_size), "text_key", "left")
    )
    collections = max(
        1,
        math.ceil(
            (originals.agg(F.sum("fragments")).first()[0] or 0) / collection_size
        ),
    )
    partitioned = texts.join(
        originals.where("fragments > 0").hint("merge"), ["doc_id", "text_key"]
    ).mapInArrow(
        partial(_partition_fragments, cutter=cutter, collections=collections),
        "group long, records binary",
    )
    first_occurrences = _find_first_occurrences(partitioned, cutter, columns_per_pass)

    @arrow_udf(_RESULT_SCHEMA)
    def remove_repeats(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in arrays.iter_slices(
                arrays.byte_view(batch[0])[1], _SLICE_BYTES
            ):
                repeat_mask = _flag_repeated_windows(
                    cutter, *(column[chunk] for column in batch)
                )
                yield _remove_windows(batch[0][chunk], repeat_mask, min_bytes)

    is_duplicate = expr("doc_id IS NOT NULL AND is_original IS NULL")
    match_info = originals.join(first_occurrences, ["doc_id", "text_key"], "left")
    result = (
        rows.join(settle(match_info).hint("merge"), ["doc_id", "text_key"], "left")
        .withColumn("result", remove_repeats("text", is_duplicate, "anchors", "firsts"))
        .select("row", octet_length("text").cast("long").alias("n_bytes"), "result.*")
    )
    return columns.unpack_columns(
        result,
        "n_bytes",
        "spans",
        "kept",
        text=make_valid_utf8(col("kept").cast("string")),
    )


def _find_shared_anchors(
    texts: DataFrame, cutter: Fragmenter, hot_threshold: int
) -> DataFrame:
    """Return each ``text_key``'s shared ``anchors``, the hot ones (``crowded``) and their count of ``fragments``."""

    def count_anchors(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fragments = cutter.cut(batch)
        anchors, text_idx, counts = arrays.value_counts_by_group(
            fragments.anchor, np.bincount(fragments.text)
        )
        return text_idx, anchors, counts

    shared_anchors = find_shared_keys(
        texts, count_anchors, keys_per_byte=2 / (cutter.most_windows + 1)
    )
    hot_anchors = settle(
        shared_anchors.groupBy("key")
        .agg(F.sum("tag").alias("uses"))
        .where(col("uses") > hot_threshold)
    )
    return (
        lookup_join(
            shared_anchors, hot_anchors, "key", spread_by="text_key", how="left"
        )
        .repartition("text_key")
        .groupBy("text_key")
        .agg(
            collect_list("key").alias("anchors"),
            collect_list(when(col("uses").isNotNull(), col("key"))).alias("crowded"),
            F.sum("tag").alias("fragments"),
        )
    )


def _extract_shared_fragments(
    cutter: Fragmenter, texts: pa.Array, anchors: pa.ListArray
) -> Fragments:
    """Return the fragments with a shared anchor, skipping texts whose anchor list is null."""
    non_null_idx = np.flatnonzero(anchors.is_valid().to_numpy(zero_copy_only=False))
    fragments = cutter.cut(texts.take(non_null_idx))
    fragments = fragments.where(arrays.is_in(fragments.anchor, anchors.flatten()))
    return fragments._replace(text=non_null_idx[fragments.text])


def _make_record_dtype(cutter: Fragmenter) -> np.dtype:
    return np.dtype(
        [
            ("holder", _OCCURRENCE_DTYPE),
            ("collection", "u1"),
            ("bytes", "u1", (cutter.most_bytes,)),
        ]
    )


def _partition_fragments(
    batches: Iterator[pa.RecordBatch], cutter: Fragmenter, collections: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_slices(
            arrays.byte_view(batch["text"])[1], _SLICE_BYTES
        ):
            rows = batch[chunk]
            fragments = _extract_shared_fragments(
                cutter, rows["text"], rows["anchors"]
            ).split(cutter.most_windows)
            is_hot = arrays.is_in(fragments.anchor, rows["crowded"].flatten())
            for records, anchors in _iter_fragment_records(
                cutter, rows, fragments.where(~is_hot), cutter.most_windows
            ):
                yield _serialize_by_collection(records, anchors % collections)
            for records, _ in _iter_fragment_records(
                cutter, rows, fragments.where(is_hot), most_windows=1
            ):
                starts = np.arange(len(records)) * cutter.most_bytes
                hashes = arrays.hash_spans(
                    records["bytes"].ravel(),
                    starts,
                    np.full(len(starts), cutter.window_bytes),
                )
                yield _serialize_by_collection(records, hashes % collections)


def _serialize_by_collection(
    records: np.ndarray, collections: np.ndarray
) -> pa.RecordBatch:
    groups, records["collection"] = np.divmod(collections, _COLLECTIONS_PER_GROUP)
    return arrays.serialize_by_group(records, groups)


def _iter_fragment_records(
    cutter: Fragmenter, rows: pa.RecordBatch, fragments: Fragments, most_windows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fragment records (occurrence and padded bytes) and their anchors in chunks of bounded size."""
    data, offsets = arrays.byte_view(rows["text"])
    sliding_bytes = sliding_window_view(
        np.append(data, np.zeros(cutter.most_bytes, np.uint8)), cutter.most_bytes
    )
    sizes = -(-fragments.windows // most_windows) * cutter.most_bytes
    for chunk in arrays.iter_slices(arrays.counts_to_offsets(sizes), 4 * _SLICE_BYTES):
        text_idx, start, windows, anchor = fragments.where(chunk).split(most_windows)
        records = np.empty(len(text_idx), _make_record_dtype(cutter))
        occurrences = records["holder"]
        occurrences["doc_id"], occurrences["text_key"] = (
            rows["doc_id"].to_numpy()[text_idx],
            rows["text_key"].to_numpy()[text_idx],
        )
        occurrences["start"], occurrences["windows"] = start, windows
        in_fragment = (
            np.arange(cutter.most_bytes) < (windows + cutter.window_bytes - 1)[:, None]
        )
        records["bytes"] = np.where(
            in_fragment, sliding_bytes[offsets[text_idx] + start], BLANK_BYTE
        )
        is_first = _is_group_min(occurrences["doc_id"], _assign_string_ids(records))
        yield records.compress(is_first), anchor[is_first]


def _assign_string_ids(records: np.ndarray) -> np.ndarray:
    """Dictionary-encode the records so that those with identical bytes share a zero-based id."""
    count, width = records["bytes"].shape
    strings = pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(records["bytes"].tobytes())]
    )
    return strings.dictionary_encode().indices.to_numpy()


def _is_group_min(ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    group_min = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(group_min, groups, np.ascontiguousarray(ids))
    return ids == group_min[groups]


def _find_first_occurrences(
    partitioned: DataFrame, cutter: Fragmenter, columns_per_pass: int
) -> DataFrame:
    """Index and scan all collections. Return ``firsts`` per ``doc_id`` and ``text_key``, encoded as in ``_scan``."""

    def init_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = np.empty(0, _make_record_dtype(cutter))
        for batch in batches:
            records = np.concatenate(
                [records, arrays.deserialize_records(batch["records"], records.dtype)]
            )
            records = records.compress(
                _is_group_min(records["holder"]["doc_id"], _assign_string_ids(records))
            )
        for collection in np.unique(records["collection"]):
            members = records.compress(records["collection"] == collection)
            string_ids = _assign_string_ids(members)
            index = CollectionBwt.begin(
                members["bytes"][np.unique(string_ids, return_index=True)[1]]
            )
            entries = {
                "holders": members["holder"].tobytes(),
                "strings": string_ids.tobytes(),
            }
            yield pa.RecordBatch.from_pylist(
                [entries | index.advance(columns_per_pass).stored()]
            )

    def restore_and_advance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[dict, CollectionBwt]]:
        for batch in batches:
            for state in map(pa.StructScalar.as_py, batch.to_struct_array()):
                yield state, CollectionBwt.from_stored(state).advance(columns_per_pass)

    def advance_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([state | index.stored()])
            for state, index in restore_and_advance(batches)
        )

    def finalize_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _scan(cutter, state, index) for state, index in restore_and_advance(batches)
        )

    spark = partitioned.sparkSession
    folder = Folder(spark, resolve_output_dir(spark, None))
    collections = partitioned.groupBy("group").applyInArrow(
        init_indexes, _COLLECTION_SCHEMA
    )
    for pass_idx in range(max(1, math.ceil(cutter.most_bytes / columns_per_pass) - 1)):
        with releasing_shuffles(spark):
            collections.write.options(**_PARQUET_OPTIONS).parquet(
                folder.location(f"pass-{pass_idx}")
            )
        if pass_idx:
            folder.remove(f"pass-{pass_idx - 1}")
        checkpoint = spark.read.schema(_COLLECTION_SCHEMA).parquet(
            folder.location(f"pass-{pass_idx}")
        )
        collections = checkpoint.mapInArrow(advance_indexes, _COLLECTION_SCHEMA)
    first_occurrences = settle(
        checkpoint.mapInArrow(finalize_indexes, "doc_id long, text_key long, mark long")
        .repartition("doc_id", "text_key")
        .groupBy("doc_id", "text_key")
        .agg(collect_list("mark").alias("firsts"))
    )
    folder.remove("")
    return first_occurrences


def _scan(cutter: Fragmenter, state: dict, index: CollectionBwt) -> pa.RecordBatch:
    """Find the windows of each fragment that no earlier document contains.

    Each ``mark`` packs the fragment's start offset in its high bits and one flag per window in its low bits.
    """
    occurrences = np.frombuffer(state["holders"], _OCCURRENCE_DTYPE)
    string_ids = np.frombuffer(state["strings"], np.int32)
    is_window = np.arange(MAX_WINDOWS) < occurrences["windows"][:, None]
    suffix_rows = index.suffix_rows(MAX_WINDOWS)[string_ids][is_window]
    window_groups = np.cumsum(index.common < cutter.window_bytes, dtype=np.int32)[
        suffix_rows
    ]
    is_first = np.zeros_like(is_window)
    is_first[is_window] = _is_group_min(
        np.repeat(occurrences["doc_id"], occurrences["windows"]), window_groups
    )
    bitmasks = np.packbits(is_first, bitorder="little").view("<u4")
    marks = occurrences["start"].astype(np.int64) << MAX_WINDOWS | bitmasks
    batch = pa.record_batch(
        {
            "doc_id": occurrences["doc_id"],
            "text_key": occurrences["text_key"],
            "mark": marks,
        }
    )
    return batch.filter(bitmasks > 0)


def _flag_repeated_windows(
    cutter: Fragmenter,
    texts: pa.Array,
    is_duplicate: pa.Array,
    anchors: pa.ListArray,
    first_occurrences: pa.ListArray,
) -> np.ndarray:
    """Return a per-byte mask that is true at the start of each window also found in an earlier document."""
    data, offsets = arrays.byte_view(texts)
    repeat_mask = np.zeros(len(data), bool)
    for text_idx in np.flatnonzero(is_duplicate.to_numpy(zero_copy_only=False)):
        repeat_mask[
            offsets[text_idx] : max(offsets[text_idx + 1] - cutter.window_bytes + 1, 0)
        ] = True
    fragments = _extract_shared_fragments(cutter, texts, anchors)
    repeat_mask[
        arrays.concat_ranges(
            offsets[fragments.text] + fragments.start, fragments.windows
        )
    ] = True

    marks = first_occurrences.flatten().to_numpy()
    starts = np.repeat(
        offsets[:-1], first_occurrences.value_lengths().fill_null(0).to_numpy()
    ) + (marks >> MAX_WINDOWS)
    set_bits = np.flatnonzero(
        np.unpackbits(marks.astype("<u4").view(np.uint8), bitorder="little").view(bool)
    )
    repeat_mask[starts[set_bits // MAX_WINDOWS] + set_bits % MAX_WINDOWS] = False
    return repeat_mask


def _remove_windows(
    texts: pa.Array, repeat_mask: np.ndarray, window_bytes: int
) -> pa.StructArray:
    data, offsets = arrays.byte_view(texts)
    edges = np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
    boundaries = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    boundaries = boundaries[repeat_mask[boundaries - 1] & repeat_mask[boundaries]]
    starts = np.sort(np.append(edges[::2], boundaries))
    stops = np.sort(np.append(edges[1::2], boundaries)) + window_bytes - 1

    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_disjoint = np.ones(len(starts) + 1, bool)
    is_disjoint[1:-1] = (starts[1:] > stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    starts = starts[is_disjoint[:-1]]
    stops = stops[is_disjoint[1:]]
    text_idx = text_idx[is_disjoint[:-1]]
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], stops - offsets[text_idx]], ["start", "stop"]
    )

    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    kept_offsets = offsets - arrays.counts_to_offsets(stops - starts)[span_offsets]
    fields = [
        arrays.make_binary_array(kept_bytes, kept_offsets),
        arrays.make_list_array(spans, span_offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["kept", "spans"])
