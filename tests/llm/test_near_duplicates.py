import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    edited,
    create_docs_df,
    numbered,
    generate_text,
    run_sql,
    tokenize_words,
)
from tests.support import assert_rows_equal, assert_tables_equal
from wordtide.llm import queries, queries_sql
from wordtide.llm.batches import list_array_to_matrix
from wordtide.llm.minhash import FALSE_NEGATIVE_RATE, MinHash
from wordtide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = tokenize_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_text_with_shingles(start, n_shingles):
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(bits):
    minhash = MinHash(hashes=1024, bits=bits)
    signatures = list_array_to_matrix(
        minhash.sketch(
            pa.array([make_text_with_shingles(n, 300) for n in (0, 30, 100, 300)])
        ).field("signature")
    )
    assert signatures[0].nbytes == 1024 * bits // 8
    assert minhash.estimate(signatures[0], signatures) == pytest.approx(
        [1, 270 / 330, 0.5, 0], abs=0.08
    )


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_lsh_bands_bound_false_negative_rate(percent):
    minhash = MinHash(percent)
    assert (
        1 - (percent / 100) ** minhash.band_rows
    ) ** minhash.bands <= FALSE_NEGATIVE_RATE


def test_band_collision_rate_matches_independent_hashes():
    minhash = MinHash()
    texts = [
        make_text_with_shingles(1000 * pair + shift, 90)
        for pair in range(500)
        for shift in (0, 10)
    ]
    bands = list_array_to_matrix(minhash.sketch(pa.array(texts)).field("bands"))
    collisions = bands[::2] == bands[1::2]
    assert collisions.any(axis=1).all()
    assert np.mean(collisions) == pytest.approx(0.8**minhash.band_rows, abs=0.015)


def test_components_match_brute_force_when_clusters_span_many_tiles(spark):
    base_text = generate_text(0, 120)
    near_threshold_texts = [edited(base_text, seed, 1 + seed % 3) for seed in range(60)]
    chained_texts = [
        make_text_with_shingles(5 * step, 100)
        for step in (3, 0, 6, 1, 9, 4, 7, 2, 8, 5)
    ]
    boundary_texts = [
        make_text_with_shingles(1000, 90),
        make_text_with_shingles(1010, 90),
        make_text_with_shingles(2000, 89),
        make_text_with_shingles(2010, 89),
    ]
    long_texts = [
        generate_text(1, 20_000),
        generate_text(1, 19_000),
        f"{generate_text(1, 10_000)} {generate_text(2, 10_000)}",
    ]
    texts = [
        *near_threshold_texts,
        *chained_texts,
        *boundary_texts,
        *long_texts,
        *EDGE_CASE_TEXTS * 2,
        "two words",
        *[base_text.upper()] * 30,
    ]
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components(shingle_sets, 80).items()
    ]
    conflicting_df = numbered(spark, texts).withColumns(
        {"kept": F.lit(1), "sketch": F.lit(1), "version": F.lit(1)}
    )
    assert_rows_equal(
        find_near_duplicates(conflicting_df, block_shingles=4000), expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    retained_rows = [
        (1, text_a),
        (4, text_b),
        (5, None),
        (6, None),
        (7, ""),
        (None, text_a),
        (None, text_a),
    ]
    duplicate_rows = [
        (1, text_a),
        (2, text_a),
        (3, edited(text_a, 0, 1)),
        (3, edited(text_a, 0, 1)),
        (5, None),
    ]
    docs = create_docs_df(spark, retained_rows + duplicate_rows).withColumn(
        "kept", F.lit("mine")
    )
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, "mine") for row in retained_rows]
    )


def test_document_duplicates_matches_reference_sql(spark, data_dir):
    assert_tables_equal(
        queries.document_duplicates(spark, data_dir),
        run_sql(queries_sql.DOCUMENT_DUPLICATES, data_dir),
    )
