import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    edited,
    create_docs_df,
    numbered,
    get_physical_plan,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows
from wordtide.llm.neighbours import with_next_document
from wordtide.llm.queries import document_fingerprints, document_matches
from wordtide.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_documents,
    match_documents,
    pruned_jaccard,
    match_within_tiles,
)


def plain_spots(text, spots=SpotSignatureConfig()):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stop_words = {*spots.anchors, *spots.function_words}

    def build_chain(next_words):
        return tuple(next_words[spots.distance - 1 :: spots.distance][: spots.chain])

    anchored_signatures = {
        (
            word,
            *build_chain(
                [
                    next_word
                    for next_word in words[i + 1 : i + 60]
                    if next_word not in stop_words
                ]
            ),
        )
        for i, word in enumerate(words)
        if word in spots.anchors
    }
    fallback_signatures = {
        (word, *build_chain(words[i + 1 : i + 60])) for i, word in enumerate(words)
    }
    is_prose = 25 * sum(word in spots.anchors for word in words) >= len(words)
    return (anchored_signatures if is_prose else fallback_signatures) or (
        {text} if text else set()
    )


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(
    "spots", [SpotSignatureConfig(), SpotSignatureConfig(distance=2, chain=3)]
)
def test_signatures_match_reference_implementation(spark, spots):
    base_text = generate_text(0, 200)
    texts = [
        base_text,
        base_text.upper(),
        f"Home | Login | {base_text}",
        edited(base_text, 1, 30),
        generate_text(1, 9000),
        "the of a",
        *EDGE_CASE_TEXTS,
    ]
    signatures_df = fingerprint_documents(
        numbered(spark, texts).withColumn("fingerprint", F.lit(0)), spots
    )
    actual = [
        set(signatures)
        for (signatures,) in collect_rows(signatures_df.orderBy("doc_id"), "signatures")
    ]
    expected = [plain_spots(text, spots) for text in texts]
    assert [(len(sigs), len(sigs & actual[0])) for sigs in actual] == [
        (len(sigs), len(sigs & expected[0])) for sigs in expected
    ]
    assert actual[0] == actual[1] == actual[2]


def test_shared_footer_does_not_dominate_texts_with_few_anchors(spark):
    # The product lists and their licence footer are synthetic test data.
    footer = "This page is published under the Example Licence"
    texts = [
        " ".join([*(f"{product}{n}" for n in range(100)), footer])
        for product in ("shoe", "lamp")
    ]
    docs = numbered(spark, [*texts, edited(texts[0], 0, 2)])
    signatures_df = fingerprint_documents(docs).orderBy("doc_id")
    shoe_sigs, lamp_sigs, near_duplicate_sigs = (
        set(signatures) for (signatures,) in collect_rows(signatures_df, "signatures")
    )
    assert (
        jaccard(shoe_sigs, lamp_sigs) < 0.1
        and jaccard(shoe_sigs, near_duplicate_sigs) >= 0.8
    )


def test_pruned_jaccard_skips_sets_of_very_different_size(spark):
    pairs = [
        ([1], [1, 2]),
        ([1], [1, 2, 3]),
        ([], []),
        ([], [1]),
        ([1, 2, 3], [3, 4, 5]),
    ]
    pairs_df = spark.createDataFrame(pairs, "one array<long>, other array<long>")
    assert collect_rows(
        pairs_df.select(pruned_jaccard(pairs_df.one, pairs_df.other, 50))
    ) == [(0.5,), (0.0,), (1.0,), (0.0,), (0.2,)]


def test_matching_equals_brute_force_for_any_tile_size(spark):
    base_text = generate_text(0, 150)
    texts = [edited(base_text, seed, 3 + seed % 9) for seed in range(50)] + [
        generate_text(1, n) for n in range(20, 400, 25)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, *[base_text] * 10]
    roots = components(dict(enumerate(map(plain_spots, texts))), 80)
    docs = create_docs_df(spark, [*enumerate(texts), (None, base_text)]).withColumn(
        "signatures", F.lit("clash")
    )
    expected = [
        (doc_id, root, doc_id == root)
        for doc_id, root in [*roots.items(), (None, None)]
    ]
    assert_rows_equal(match_documents(docs), expected)
    assert_rows_equal(match_documents(docs, block_signatures=600), expected)


def test_tile_emits_one_edge_per_set_without_python_udfs(spark):
    similar_sets = {doc_id: [*range(20), 100 + doc_id] for doc_id in range(60)}
    # 70 and 71 match only 72, each exactly at the threshold, and 73 falls just below it.
    chained_sets = {
        70: [*range(200, 208)],
        71: [*range(202, 210)],
        72: [*range(200, 210)],
        73: [*range(201, 208), 300],
    }
    rows = [(0, 0, *item) for item in (similar_sets | chained_sets).items()] + [
        (0, 1, 80, similar_sets[0])
    ]
    edges_df = match_within_tiles(
        spark.createDataFrame(
            rows, "block int, party int, doc_id long, signatures array<long>"
        ),
        80,
    )
    assert not re.search("Python|Arrow", get_physical_plan(edges_df))
    assert_rows_equal(
        edges_df, [*((doc_id, 0) for doc_id in range(1, 60)), (70, 71), (72, 71)]
    )


@pytest.mark.parametrize("n_docs", [0, 4])
def test_document_matches_ignores_page_boilerplate(spark, tmp_path, n_docs):
    article = generate_text(0, 200)
    texts = [
        generate_text(1, 200),
        f"Home | News | Login {article}",
        f"{'Sport | Weather | ' * 99}{article} Imprint",
        None,
    ]
    input_dir = write_corpus(
        tmp_path, [(n, text, "en") for n, text in enumerate(texts[:n_docs])]
    )
    assert_rows_equal(
        document_matches(spark, input_dir),
        [(0, 0, True), (1, 1, True), (2, 1, False), (3, 3, True)][:n_docs],
    )


@pytest.mark.parametrize(
    "ids",
    [[], [5], [3, None, 3, -(2**63), 2**63 - 1], [n * n for n in range(700)]],
    ids=len,
)
def test_pairs_each_document_with_its_successor(spark, ids):
    rows = [(doc_id, f"text {index}") for index, doc_id in enumerate(ids)]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    expected = [
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    ]
    assert_rows_equal(with_next_document(create_docs_df(spark, rows)), expected)


def test_document_fingerprints_edits_and_compares_without_python_udfs(spark, tmp_path):
    texts = [
        generate_text(0, 300),
        generate_text(0, 300),
        generate_text(1, 100),
        "😀😀😀😀",
        *EDGE_CASE_TEXTS,
    ]
    result = document_fingerprints(
        spark, write_corpus(tmp_path, [(n, text, "en") for n, text in enumerate(texts)])
    )
    rows = result.orderBy("doc_id").collect()
    for doc_id, row in enumerate(rows):
        text, next_text = texts[doc_id] or "", texts[doc_id - 1] or ""
        edited_text = text[: len(text) - len(text) // 3] + next_text[: len(text) // 3]
        assert (row.n_chars, row.edited_sha256) == (
            len(text),
            hashlib.sha256(edited_text.encode()).hexdigest(),
        )
        assert row.near_edited == pytest.approx(
            jaccard(plain_spots(text), plain_spots(edited_text))
        )
        assert row.near_next == pytest.approx(
            jaccard(plain_spots(text), plain_spots(next_text))
        )
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(result))
