"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
import sys
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import bpe, queries
from holdfast.llm.bpe.transducer import (
    Transducer,
    compile_lexicon,
    build_minimal_states,
)
from holdfast.llm.bpe.vocabulary import Vocabulary
from holdfast.llm.texts import Texts
from holdfast.operators.frames import create_local_frame
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, read_rows
from tests.support import collect_sorted_tuples

FRAGMENTS = [
    *"ast1!' \n\t\r\x1c\x85\xa0é中²\U0001f600",
    "'ll",
    "'re",
    "the",
    "<|endoftext|>",
    "<|",
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def plain_codec(tokenizer_file):
    return bpe.Codec(SimpleNamespace(value=Vocabulary(tokenizer_file)))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encodes_like_the_library(codec, tokenizer, strings):
    ids = codec.ids_of(Texts.of(strings))
    assert ids.to_lists().to_pylist() == [
        encode_with_library(tokenizer, text) for text in strings
    ]
    assert codec.vocabulary.value.decode(ids).to_pylist() == strings


@settings(deadline=None, max_examples=400)
@given(strings=st.lists(TRICKY_TEXT, max_size=5))
def test_batch_encoding_matches_library(plain_codec, tokenizer, strings):
    assert_encodes_like_the_library(plain_codec, tokenizer, strings)


def test_encoding_matches_library_across_unicode_range(plain_codec, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 61),
        *range(0xE000, sys.maxunicode, 211),
    ]
    strings = [f"a{char}1{char} {char}{char}!" for char in map(chr, code_points)]
    assert_encodes_like_the_library(plain_codec, tokenizer, strings)


def test_encoding_matches_library_across_word_lengths(plain_codec, tokenizer):
    stems = ("a", "ab", " ", "=", "internationalisation", "中文", "0123456789")
    strings = [(stem * size)[:size] for stem in stems for size in [*range(1, 70), 5000]]
    assert_encodes_like_the_library(plain_codec, tokenizer, strings)


def test_special_tokens_do_not_span_documents(plain_codec, tokenizer):
    assert_encodes_like_the_library(
        plain_codec, tokenizer, ["a<|end", "oftext|>'", "s ", " b"]
    )


@settings(deadline=None)
@given(
    lexicon=st.dictionaries(
        st.text("abé", min_size=1, max_size=5), st.lists(st.integers(0, 2))
    ),
    others=st.lists(st.text("abé", min_size=1, max_size=6), min_size=1),
)
def test_transducer_accepts_only_lexicon_words(tmp_path_factory, lexicon, others):
    path = tmp_path_factory.mktemp("lexicon") / "arcs"
    path.write_bytes(
        compile_lexicon({word.encode(): ids for word, ids in lexicon.items()})
    )
    words = [*others, *lexicon]
    in_lexicon, ids = Transducer(str(path)).look_up(pa.array(words).cast(pa.binary()))
    assert in_lexicon.tolist() == [word in lexicon for word in words]
    assert ids.to_lists().to_pylist() == [
        lexicon[word] for word in words if word in lexicon
    ]


def test_words_with_different_ids_share_suffix_states():
    stems = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alking": 7, b"alked": 8}
    lexicon = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    single_stem_lexicon = {
        word: ids for word, ids in lexicon.items() if word.startswith(b"w")
    }
    assert (
        len(build_minimal_states(lexicon))
        == len(build_minimal_states(single_stem_lexicon))
        == 10
    )


def test_rejects_unsupported_tokenizer(tokenizer_file, tmp_path):
    config = json.loads(tokenizer_file.read_text()) | {"normalizer": {"type": "NFC"}}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tmp_path / "other.json")


def test_frequent_words_exclude_ties_at_cutoff(spark, codec):
    word_counts = Counter(one=9, two=7, tied=5, also=5, rare=1)
    docs = documents(spark, enumerate(f" {word}" for word in word_counts.elements()))
    assert collect_sorted_tuples(bpe.get_frequent_words(docs, codec, size=3)) == [
        (b" one", 9),
        (b" two", 7),
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_decode_round_trips_edge_case_rows(spark, codec, tokenizer, rows):
    docs = documents(spark, rows)
    compiled_codec = codec.with_lexicon(docs)
    decoded_df = bpe.decode(bpe.encode(docs, compiled_codec), compiled_codec)
    assert sort_rows(
        decoded_df.select("doc_id", "ids", "decoded", "key").collect()
    ) == sort_rows(
        (doc_id, encode_with_library(tokenizer, text), text or "", "extra")
        for doc_id, text in rows
    )


def test_decode_handles_truncated_invalid_and_null_ids(spark, codec, tokenizer):
    truncated_ids = encode_with_library(tokenizer, "a\U0001f600")[:-1]
    rows = [(0, truncated_ids), (1, [50256, 64, 999_999, None, -1]), (2, None)]
    decoded_df = bpe.decode(
        create_local_frame(spark, rows, "row int, ids array<int>"), codec
    )
    assert collect_sorted_tuples(decoded_df, "row", "decoded") == [
        (0, tokenizer.decode(truncated_ids)),
        (1, "<|endoftext|>a"),
        (2, ""),
    ]


def test_round_trip_query_hashes_every_document(spark, sample_folder, tokenizer):
    def build_expected_row(doc):
        ids = encode_with_library(tokenizer, doc["text"])
        text = tokenizer.decode(ids, skip_special_tokens=False)
        parts = np.array(ids, "<u4").tobytes(), text.encode()
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(part).hexdigest() for part in parts),
        )

    docs = read_rows(sample_folder, "documents")
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, sample_folder)
    ) == sorted(map(build_expected_row, docs))
