"""Byte-pair encoding (BPE) and decoding of documents using a tokenization automaton.

The vocabulary is a ``tokenizers`` JSON file for a byte-level BPE model, with or without an end-of-word
suffix. That library is used only for normalization and pre-tokenization, as configured in the file. The
automaton produces the tokens, which match the library's ``encode`` output without added special tokens.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from wickline.llm import arrays, columns
from wickline.llm.bpe_automaton import LabelTrie, Merge, compile_merges, encode_words

_SLICE_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_CHUNKS_PER_STEP = 30_000
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Chunks of a synthetic text, used to detect normalization or pre-tokenization rules that span whitespace.
_PROBE_CHUNKS = ("It's", " one,", "\n\nTwo.", "  3", "\t(é)", " ")

# A byte-level vocabulary maps these bytes to the same code point, and all others to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}
_FIRST_FREE_SYMBOL = 0x200
# The last two UTF-8 bytes of each non-ASCII whitespace character, packed into an integer.
_WIDE_SPACE_TAILS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class Codec:
    """A BPE encoder and decoder, compiled once on the driver from a vocabulary file and serialized with the tasks."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        self._rules = Tokenizer.from_str(json.dumps(config | overrides))
        vocab = config["model"]["vocab"]
        word_suffix = config["model"].get("end_of_word_suffix") or ""
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

        # Represent each added token as a word of one reserved symbol, so it cannot collide with regular text.
        self._added_symbols = {
            content: chr(_FIRST_FREE_SYMBOL + index)
            for index, content in enumerate(added_ids)
        }
        longest_first = "|".join(
            map(re.escape, sorted(added_ids, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._check_supported(config, path)

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        merges = [
            Merge(vocab[left], vocab[right], vocab[left + right])
            for left, right in pairs
        ]
        id_to_token = {
            token_id: token for token, token_id in [*vocab.items(), *added_ids.items()]
        }
        self._automaton = compile_merges(max(id_to_token) + 1, merges)
        inner, final = (
            _get_tokens_by_spelling(vocab, merges, suffix)
            for suffix in ("", word_suffix)
        )
        self._lexicon = LabelTrie(
            inner,
            final
            | {self._added_symbols[token]: added_ids[token] for token in added_ids},
        )

        as_bytes = config["decoder"] is not None
        labels = [
            _encode_token_label(id_to_token[i], as_bytes) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._labels = pa.array([*labels, None], pa.binary())
        self._separator = b"" if as_bytes else b" "
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Chunks are deduplicated and cached to avoid re-encoding them."""
        if self._chunks.nbytes + self._chunk_ids.nbytes > _CACHE_BYTES:
            self._forget()
        chunks, offsets = _split_before_whitespace(texts)
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_array.dictionary
        batches = (
            self._chunks[i : i + _CHUNKS_PER_STEP]
            for i in range(num_cached, len(self._chunks), _CHUNKS_PER_STEP)
        )
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, *map(self._encode_chunks, batches)]
        )
        return _concat_lists_by_offsets(
            self._chunk_ids.take(dict_array.indices[num_cached:]), offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists are treated as empty, and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._labels) - 1
        labels = self._labels.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        offsets = arrays.counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if labels.null_count:
            offsets = arrays.counts_to_offsets(
                labels.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            arrays.make_list_array(labels.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _forget(self) -> None:
        self._chunks, self._chunk_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, offsets = self._pre_split(chunks.to_pylist())
        dict_array = pa.array(words, pa.string()).dictionary_encode()
        ids = arrays.make_list_array(
            *encode_words(
                self._automaton, self._lexicon, dict_array.dictionary.to_pylist()
            )
        )
        return _concat_lists_by_offsets(ids.take(dict_array.indices), np.array(offsets))

    def _pre_split(self, chunks: list[str]) -> tuple[list[str], list[int]]:
        """Normalize and pre-tokenize chunks. Return the words, in vocabulary symbols, and per-chunk offsets."""
        normalize = (
            self._rules.normalizer.normalize_str if self._rules.normalizer else str
        )
        pre_tokenize = self._rules.pre_tokenizer.pre_tokenize_str
        words, offsets = [], [0]
        for chunk in chunks:
            for part in self._added_pattern.split(chunk):
                if part in self._added_symbols:
                    words.append(self._added_symbols[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            offsets.append(len(words))
        return words, offsets

    def _check_supported(self, config: dict, path: str) -> None:
        is_supported = (
            config["model"].get("type") == "BPE"
            and not any(
                config["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS
            )
            and not any(
                token[option]
                for token in config["added_tokens"]
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
            and (config["decoder"] is None or config["decoder"]["type"] == "ByteLevel")
            and '"ByteLevel"' in json.dumps(config["pre_tokenizer"])
            and self._pre_split(list(_PROBE_CHUNKS))[0]
            == self._pre_split(["".join(_PROBE_CHUNKS)])[0]
        )
        if not is_supported:
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer whose words end at white space"
            )


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add an ``ids`` column of token ids, without truncation or padding. Null text yields an empty array."""
    return docs.withColumn(
        "ids",
        arrays.make_text_udf(codec.encode, "array<int>", _SLICE_BYTES)(columns.text()),
    )


def decode_documents(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens."""
    return encoded_df.withColumn(
        "decoded", arrow_udf(lambda ids: codec.decode(ids), "string")("ids")
    )


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add the ``ids`` and ``decoded`` columns in a single Python UDF pass."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result = arrays.make_text_udf(
        encode_and_decode, "ids array<int>, decoded string", _SLICE_BYTES
    )(columns.text())
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _get_tokens_by_spelling(
    vocab: dict[str, int], merges: list[Merge], suffix: str
) -> dict[str, int]:
    """Return the ids of tokens whose last base symbol has ``suffix``, keyed by the token string without it."""
    matching_ids = {vocab[symbol + suffix] for symbol in _BYTE_OF_SYMBOL}
    for merge in merges:
        if merge.right in matching_ids:
            matching_ids.add(merge.merged)
    return {
        token.removesuffix(suffix): token_id
        for token, token_id in vocab.items()
        if token_id in matching_ids
    }


def _encode_token_label(token: str, as_bytes: bool) -> bytes:
    if as_bytes and _BYTE_OF_SYMBOL.keys() >= set(token):
        return bytes(_BYTE_OF_SYMBOL[symbol] for symbol in token)
    return token.encode()


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each whitespace run that starts with an ASCII character. Return the chunks and per-text offsets."""
    data, offsets = arrays.byte_view(texts)
    is_space = arrays.is_whitespace(data)
    splits = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[splits] = ~np.isin(
        data[splits - 2].astype(np.int32) << 8 | data[splits - 1], _WIDE_SPACE_TAILS
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def _concat_lists_by_offsets(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return arrays.make_list_array(lists.values, lists.offsets.to_numpy()[offsets])
