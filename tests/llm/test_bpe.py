"""Tests that BPE token IDs match tiktoken and decode back to the original text."""

from __future__ import annotations

import base64
import os
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_tokens, encode_texts
from starwright.llm.perfect_hash import PerfectHash
from starwright.llm.queries import (
    VOCABULARY_FILE,
    load_corpus_vocabulary,
    token_round_trip,
)
from starwright.llm.tables import DOCUMENTS
from tests.llm.samples import (
    assert_columns_preserved,
    create_stored_df,
    generate_labelled_texts,
    with_clashing_columns,
)
from tests.support.frames import collect_sorted_tuples


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_corpus_vocabulary(spark)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("count", [1, 2, 3, 17, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = [str(i).encode() for i in range(count)]
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 0 <= perfect_hash.slots([b"stranger"])[0] < count


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text(" \n\t\x1c\x85\xa0'stleaé1.!"), max_size=4))
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode(vocabulary, expected_ids):
    # Cover the first four Unicode planes, including unassigned code points; later planes have no letters, digits or whitespace.
    assert not regex.search(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x40000, 0x110000)))
    )
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    actual_ids = vocabulary.encode(pa.array(texts, pa.binary())).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual_ids, strict=True)
        if ids != expected_ids(text)
    ] == []


def test_cache_eviction_does_not_change_token_ids(vocabulary, expected_ids):
    texts = [text for _, text, *_ in generate_labelled_texts(40)]
    with patch("starwright.llm.bpe.MEMO_BYTES", 4000):
        actual_ids = [
            vocabulary.encode(pa.array([text.encode()]))[0].as_py() for text in texts
        ]
        assert actual_ids == list(map(expected_ids, texts))


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    vocabulary = Vocabulary(
        {**{bytes([value]): value for value in range(256)}, b"abc": 300, b"aa": 301}
    )
    assert vocabulary.encode(pa.array([b"abc", b"abcd", b"aaa"])).to_pylist() == [
        [300],
        [97, 98, 99, 100],
        [301, 97],
    ]
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


def test_encode_and_decode_handle_edge_cases(spark, vocabulary, expected_ids):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        "ab" * 30_000,
        "a long text " * 250_000,
    ]
    docs_df = with_clashing_columns(
        create_stored_df(spark, list(zip(texts)), "text string"), "token_ids", "decoded"
    )
    result_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert len(
        rows := collect_sorted_tuples(result_df, "text", "token_ids", "decoded")
    ) == len(texts)
    assert all(
        (ids, decoded) == (expected_ids(text or ""), (text or "").encode())
        for text, ids, decoded in rows
    )
    assert_columns_preserved(result_df)
    assert (
        decode_tokens(encode_texts(docs_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = create_stored_df(
        spark,
        list(enumerate([None, [], [None], [-1], [64, 10**6]])),
        "n int, token_ids array<int>",
    )
    assert [
        decoded
        for _, decoded in collect_sorted_tuples(
            decode_tokens(token_ids_df, vocabulary), "n", "decoded"
        )
    ] == [b"", b"", *[None] * 3]


def test_sample_documents_round_trip(spark, sample_dir, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    expected = [
        build_expected_row(*row)
        for row in collect_sorted_tuples(
            DOCUMENTS.read(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert collect_sorted_tuples(token_round_trip(spark, sample_dir)) == expected
