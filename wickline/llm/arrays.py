"""NumPy and Arrow utilities for processing batches of text inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def make_text_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to whole texts, in batches of about ``slice_bytes``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(byte_view(texts)[1], slice_bytes):
                yield function(texts[row_slice])
                # Release memory explicitly: Arrow's pool retains freed buffers, and workers are reused across tasks.
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group id of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_in(values: np.ndarray, value_set: np.ndarray | pa.Array) -> np.ndarray:
    """Test membership like ``np.isin``, but with a hash lookup, which is several times faster on large arrays."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def serialize_by_group(records: np.ndarray, group_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize ``records`` into one row per ``group``, which Spark shuffles much faster than one row per record."""
    sort_keys = np.sort(group_ids.astype(np.int64) << 32 | np.arange(len(group_ids)))
    group_ids = sort_keys >> 32
    run_offsets = find_run_offsets(sort_keys >> 32)
    payloads = make_binary_array(
        records.take(sort_keys & 0xFFFFFFFF).view(np.uint8),
        run_offsets * records.itemsize,
    )
    return pa.record_batch({"group": group_ids[run_offsets[:-1]], "records": payloads})


def deserialize_records(payloads: pa.Array, record_dtype: np.dtype) -> np.ndarray:
    """Deserialize the binary payloads from ``serialize_by_group`` into a single array of records."""
    return np.frombuffer(byte_view(payloads)[0], record_dtype)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 output function, which is bijective."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    excess_bytes = np.maximum(
        block_offsets + 8 - np.repeat(lengths, block_counts), 0
    ).astype(np.uint64)
    blocks = uint64_windows(data)[np.repeat(starts, block_counts) + block_offsets] << (
        excess_bytes << np.uint64(3)
    )
    prefix_sums = np.zeros(len(blocks) + 1, np.uint64)
    np.cumsum(splitmix64(blocks ^ splitmix64(block_offsets)), out=prefix_sums[1:])
    return splitmix64(
        np.diff(prefix_sums[counts_to_offsets(block_counts)])
        + lengths.astype(np.uint64)
    )


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return each word's start and length, and each text's word count."""
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    return starts, ends + 1 - starts, np.diff(np.searchsorted(starts, offsets))


def value_counts_by_group(
    values: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each contiguous group, with their group ids and counts."""
    values = values.copy()
    group_ids = counts_to_group_ids(group_sizes)
    for start, stop in pairwise(counts_to_offsets(group_sizes).tolist()):
        values[start:stop].sort()
    run_offsets = find_run_offsets(values, group_ids)
    return values[run_offsets[:-1]], group_ids[run_offsets[:-1]], np.diff(run_offsets)
