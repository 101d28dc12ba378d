import hashlib
import json
import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from wickline.llm import bpe, queries
from wickline.llm.bpe_automaton import LabelTrie, Merge, compile_merges, encode_words

# Edge cases for normalisation and pre-tokenisation: special tokens, Unicode whitespace, combining marks and case mappings.
EDGE_CASE_STRINGS = """<|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w> 's 'LL the aaa 12 ... ΟΔΟΣ İ ß ǅ é ̸ 한 ᅡ
    🙂""".split() + [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "​",
    "　",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=5), max_size=12
).map("".join)


def get_vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[list[int], str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(get_vocabulary_path(request.param)), Tokenizer.from_file(
        get_vocabulary_path(request.param)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.lists(st.text("ab", min_size=1)),
)
def test_automaton_matches_sequential_merges(merge_candidates, words):
    tokens, merges = ["a", "b"], []
    for left, right in merge_candidates:
        left, right = left % len(tokens), right % len(tokens)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) < 20
        ):
            merges.append(Merge(left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    words = words + tokens + ["".join(tokens)]

    encoded, offsets = encode_words(
        compile_merges(len(tokens), merges), LabelTrie(vocab, vocab), words
    )
    pairs = [(tokens[left], tokens[right]) for left, right, _ in merges]
    for word, (start, stop) in zip(words, pairwise(offsets), strict=True):
        assert [
            tokens[token_id] for token_id in encoded[start:stop]
        ] == brute_force.apply_bpe_merges(word, pairs)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_round_trip_matches_reference_tokenizer(pair, texts):
    codec, tokenizer = pair
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(tokenizer, text) for text in texts]


def test_encodes_full_vocabulary_and_very_long_words(pair, monkeypatch):
    codec, tokenizer = pair
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 1000)
    tokens = [
        tokenizer.decode([token_id]).removesuffix("</w>")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    for text in (
        " ".join(tokens),
        "".join(filter(str.isalpha, tokens))[:70_000],
        "a" * 10_001,
    ):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference_round_trip(tokenizer, text)[0]
        ]


def test_decode_skips_unknown_ids_and_replaces_truncated_utf8(pair):
    codec, tokenizer = pair
    id_lists = [[1000, 10**6, 172, 2000], []]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert codec.decode(
        pa.array([*id_lists, None, [None, -1]], pa.list_(pa.int32()))
    ).to_pylist() == [*expected, "", ""]


def test_handles_edge_case_rows(spark, pair):
    codec, tokenizer = pair
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text))
        for doc_id, text in make_edge_case_documents()
    ]
    for result in (
        bpe.round_trip(docs, codec),
        bpe.decode_documents(bpe.encode_documents(docs, codec), codec),
    ):
        assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)
    assert_columns_preserved(result, "ids")
    assert bpe.round_trip(documents(spark, []), codec).collect() == []


def test_rejects_unsupported_config_and_out_of_order_merges(tmp_path):
    config = json.loads(
        Path(get_vocabulary_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Codec(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="before it is made"):
        compile_merges(3, [Merge(0, 1, 2), Merge(0, 0, 1)])


def test_report_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    expected = []
    for doc_id, text in read_sample_documents(sample_dir):
        ids, decoded = reference_round_trip(tokenizer, text)
        digests = [
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, sample_dir), expected)
