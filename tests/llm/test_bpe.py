import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tests.support import assert_rows_equal
from wordtide.llm import bpe
from wordtide.llm.merge_tree import Merges
from wordtide.llm.queries import round_trip

MERGES = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (3, 0, 5), (1, 3, 6), (2, 1, 7), (4, 4, 8)]
FRAGMENTS = [
    "'s",
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "a",
    "the",
    "12",
    "!",
    "<|endoftext|>",
    "\x1c",
    "\x85",
    "࢏",
    "é",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(path):
    return bpe.Vocabulary(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def reference_bpe_merge(symbols):
    ranks = {merge[:2]: rank for rank, merge in enumerate(MERGES)}
    while candidates := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, i = min(candidates)
        symbols = [*symbols[:i], MERGES[rank][2], *symbols[i + 2 :]]
    return symbols


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 1), max_size=20), st.sampled_from([1, 1, 30])
        ),
        max_size=8,
    )
)
def test_merge_tree_merges_leftmost_lowest_rank_pair(piece_specs):
    pieces = [piece * repeats for piece, repeats in piece_specs]
    lengths, symbols = Merges(MERGES).apply(
        np.array([len(piece) for piece in pieces], int), np.array(sum(pieces, []))
    )
    expected = [reference_bpe_merge(piece) for piece in pieces]
    assert (lengths.tolist(), symbols.tolist()) == (
        [len(piece) for piece in expected],
        sum(expected, []),
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_encode_matches_tokenizers_library(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_decode_matches_tokenizers_library_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids, None, [None, -1]], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "",
    ]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    def expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        return (
            doc_id,
            ids,
            text or "",
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
        )

    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 20_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    conflicting_df = create_docs_df(spark, rows).withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit(1)}
    )
    result = round_trip(conflicting_df).select(
        "doc_id", "token_ids", "decoded", "n_tokens", "ids_sha256"
    )
    assert sorted(map(tuple, result.collect()), key=str) == sorted(
        (expected_row(*row) for row in rows), key=str
    )
    assert_rows_equal(round_trip(conflicting_df.limit(0)), [])

    two_step_df = bpe.decode(bpe.encode(conflicting_df, vocabulary), vocabulary).select(
        result.columns[:3]
    )
    assert sorted(two_step_df.collect(), key=str) == sorted(
        result.select(result.columns[:3]).collect(), key=str
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
