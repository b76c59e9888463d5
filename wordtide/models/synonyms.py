"""Find keywords and hashtags that are used in similar contexts, so that they can be counted together.

A term is represented by its context words, weighted by positive pointwise mutual information. To avoid an all-pairs
comparison, terms are hashed into buckets by context and by stem, then compared within each bucket in tiles whose size
is bounded even for skewed buckets. As with any locality-sensitive hashing, a pair that shares no bucket is missed,
but this does not depend on the other terms. Results map rarer terms to more frequent ones.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.hashtags import normalize_word
from wordtide.functions.words import tokenize_and_clean
from wordtide.operators.cooccurrence import symmetrise_pairs
from wordtide.operators.keywords import drop_stop_words
from wordtide.operators.ranking import top_k
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.scratch import materialize

DIMENSIONS = 512
BLOCK_TERMS = 256

_BANDS = 16
_HASHES_PER_BAND = 2
_PAIR_BATCH_SIZE = 2048
# Exceeds any similarity error caused by single precision and rounding.
_SIMILARITY_TOLERANCE = 1e-3
_PAIR_SCHEMA = (
    "term string, synonym string, n_texts long, same_stem boolean, similarity double"
)
_NEAR_MAX_RATIO = 0.9
_MAX_SUFFIX_LENGTH = 2
_MIN_STEM_LENGTH = 2


def compute_context_weights(
    texts: DataFrame, stop_words: DataFrame, reach: int = 3, min_texts: int = 10
) -> DataFrame:
    """Return ``term, n_texts, context, weight`` for terms within ``reach`` tokens of each other in ``text``.

    A term must appear in at least ``min_texts`` texts. Repeated occurrences within a text count once.
    """
    tokens = materialize(
        texts.select(
            F.array_remove(tokenize_and_clean(F.col("text")), "").alias("pieces")
        )
    )
    word_counts = materialize(
        tokens.select(F.explode(F.array_distinct("pieces")).alias("word"))
        .groupBy("word")
        .count()
    )
    frequent_words = word_counts.filter(
        (F.col("count") >= min_texts) & (normalize_word("word") != "")
    )
    terms = drop_stop_words(frequent_words, stop_words).select("word", "count")
    total_tokens = word_counts.select(F.sum("count")).scalar()

    def build_pairs_at(distance: int) -> Column:
        def build_pair_key(left: Column, right: Column) -> Column:
            return F.when(
                left != right,
                F.concat_ws(" ", F.least(left, right), F.greatest(left, right)),
            )

        return F.zip_with(
            "pieces", F.slice("pieces", distance + 1, F.size("pieces")), build_pair_key
        )

    expected = F.col("n_item") / total_tokens * F.col("n_other") * 2 * reach
    associated_pairs = (
        tokens.select(
            F.explode(
                F.array_distinct(F.concat(*map(build_pairs_at, range(1, reach + 1))))
            ).alias("pair")
        )
        .groupBy("pair")
        .count()
        .filter(F.col("count") > 1)
        .withColumns(
            {
                "item": F.substring_index("pair", " ", 1),
                "other": F.substring_index("pair", " ", -1),
            }
        )
        .join(terms.toDF("item", "n_item"), "item")
        .join(terms.toDF("other", "n_other"), "other")
        .filter(F.col("count") > expected)
        .select(
            "item",
            "other",
            (F.sqrt("count") * F.ln(F.col("count") / expected)).alias("weight"),
        )
    )
    return (
        symmetrise_pairs(associated_pairs)
        .toDF("term", "context", "weight")
        .join(frequent_words.toDF("term", "n_texts"), "term")
    )


def find_synonyms(
    weights: DataFrame,
    k: int = 3,
    min_similarity: float = 0.5,
    min_stem_similarity: float = 0.1,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return ``term, rank, synonym, similarity, same_stem`` for up to ``k`` more frequent synonyms of each term.

    Synonyms with the same stem rank first and have a lower similarity threshold, because spelling is evidence too.
    Among candidates close to the best similarity, the most frequent ranks first, so that variants map to one
    canonical term. ``block_terms`` controls the size of the comparison tiles and does not affect the result.
    """
    tiles = _build_tiles(
        materialize(_assign_buckets(weights)),
        materialize(_build_vectors(weights)),
        block_terms,
    )
    thresholds = {False: min_similarity, True: min(min_stem_similarity, min_similarity)}
    similar_pairs = (
        tiles.mapInArrow(partial(_compare_tiles, thresholds), _PAIR_SCHEMA)
        .groupBy("term", "synonym", "n_texts")
        .agg(
            F.bool_or("same_stem").alias("same_stem"),
            F.round(F.max("similarity"), 6).alias("similarity"),
        )
        .filter(
            F.col("similarity")
            >= F.when(F.col("same_stem"), min_stem_similarity).otherwise(min_similarity)
        )
        .withColumn("leader", F.struct(-F.col("n_texts"), "synonym"))
    )
    similarity_cap = _NEAR_MAX_RATIO * F.max("similarity").over(
        Window.partitionBy("term", "same_stem")
    )
    scored_pairs = similar_pairs.withColumn(
        "merit", F.least("similarity", similarity_cap)
    )
    top_synonyms = top_k(
        scored_pairs, ["term"], [F.desc("same_stem"), F.desc("merit"), "leader"], k
    )
    return top_synonyms.select("term", "rank", "synonym", "similarity", "same_stem")


def _assign_buckets(weights: DataFrame) -> DataFrame:
    """Return ``term, n_texts, bucket, same_stem``, with one row per LSH band and one per stem of each term."""

    def weighted_minhash(seed: int) -> Column:
        """Sample a context by weighted MinHash. The collision probability of two terms approximates their overlap."""
        uniform = (F.pmod(F.xxhash64("context", F.lit(seed)), F.lit(1 << 30)) + 1) / (
            1 << 30
        )
        return F.max_by(F.xxhash64("context"), F.ln(uniform) / F.col("weight"))

    def hash_stem(suffix_length: int) -> Column:
        normalized = normalize_word("term")
        return F.xxhash64(
            F.left(
                normalized,
                F.greatest(
                    F.length(normalized) - suffix_length, F.lit(_MIN_STEM_LENGTH)
                ),
            )
        )

    signatures = materialize(
        weights.groupBy("term", "n_texts").agg(
            F.array(*map(weighted_minhash, range(_BANDS))).alias("draws")
        )
    )
    bands = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(_BANDS)))
    )
    bucket = F.xxhash64(
        "band", F.slice(F.concat("draws", "draws"), "band", _HASHES_PER_BAND)
    )
    context_buckets = bands.select("term", "n_texts", bucket, F.lit(False))
    stems = F.explode(
        F.array_distinct(F.array(*map(hash_stem, range(_MAX_SUFFIX_LENGTH + 1))))
    )
    stem_buckets = signatures.select(
        "term", "n_texts", stems.alias("bucket"), F.lit(True).alias("same_stem")
    )
    return stem_buckets.union(context_buckets)


def _build_vectors(weights: DataFrame) -> DataFrame:
    """Build a sparse ``vector`` of at most ``DIMENSIONS`` entries per term by signed feature hashing of its contexts."""
    context_hash = F.xxhash64("context")
    return (
        weights.groupBy(
            "term", F.pmod(context_hash, F.lit(DIMENSIONS)).cast("short").alias("axis")
        )
        .agg(
            F.sum(F.signum(context_hash) * F.col("weight")).cast("float").alias("value")
        )
        .groupBy("term")
        .agg(F.collect_list(F.struct("axis", "value")).alias("entries"))
        .select("term", "entries.axis", "entries.value")
        .select("term", F.struct("axis", "value").alias("vector"))
    )


def _build_tiles(
    term_buckets: DataFrame, vectors: DataFrame, block_terms: int
) -> DataFrame:
    """Return ``same_stem, across, terms`` for each block and block pair of a bucket, most frequent terms first."""
    bucket_sizes = aggregate_for_skew_join(
        term_buckets, "bucket", count=F.count("*")
    ).filter(F.col("count") > 1)
    n_blocks = F.ceil(F.col("count") / block_terms)
    term_struct = F.struct(
        (-F.col("n_texts")).cast("long").alias("rarity"),
        "term",
        "block",
        "vector.axis",
        "vector.value",
    )
    return (
        term_buckets.join(bucket_sizes, "bucket")
        .join(vectors, "term")
        .withColumn("block", F.pmod(F.xxhash64("term"), n_blocks))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "facing"), "high": F.greatest("block", "facing")}
        )
        .repartition("bucket", "low", "high")
        .groupBy("bucket", "low", "high", "same_stem")
        .agg(F.sort_array(F.collect_list(term_struct)).alias("terms"))
        .select("same_stem", (F.col("low") != F.col("high")).alias("across"), "terms")
    )


def _compare_tiles(
    floors: dict[bool, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield only the pairs in each tile that meet the similarity threshold for their bucket type, within tolerance."""
    for batch in batches:
        for same_stem, is_cross_block, tile in zip(
            batch["same_stem"].to_pylist(), batch["across"].to_pylist(), batch["terms"]
        ):
            terms = tile.values
            for term_idx, synonym_idx, similarity in _find_similar_pairs(
                terms, is_cross_block, floors[same_stem] - _SIMILARITY_TOLERANCE
            ):
                pairs = {
                    "term": terms.field("term").take(term_idx),
                    "synonym": terms.field("term").take(synonym_idx),
                    "n_texts": -terms.field("rarity").to_numpy()[synonym_idx],
                    "same_stem": np.full(len(term_idx), same_stem),
                    "similarity": similarity.astype(np.float64),
                }
                yield pa.record_batch(pairs)


def _find_similar_pairs(
    terms: pa.StructArray, is_cross_block: bool, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of rarer term indices, more frequent term indices and their similarities.

    The score is the cosine similarity minus its largest summand, so one shared context cannot make a synonym.
    """
    axes = terms.field("axis")
    block_ids = terms.field("block").to_numpy()
    dense = np.zeros((len(terms), DIMENSIONS), np.float32)
    row_idx = np.repeat(np.arange(len(terms)), np.diff(axes.offsets.to_numpy()))
    dense[row_idx, axes.flatten().to_numpy()] = (
        terms.field("value").flatten().to_numpy()
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True).clip(min=1e-9)
    # The largest summand is at least the mean summand, so this upper bound never prunes a similar pair.
    is_candidate = np.tril(dense @ dense.T * (1 - 1 / DIMENSIONS) >= threshold, -1)
    candidates = np.argwhere(
        is_candidate & (block_ids[:, None] != block_ids)
        if is_cross_block
        else is_candidate
    )
    for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
        term_idx, synonym_idx = candidates[start : start + _PAIR_BATCH_SIZE].T
        products = dense[term_idx] * dense[synonym_idx]
        similarity = products.sum(axis=1) - products.max(axis=1)
        if (is_similar := similarity >= threshold).any():
            yield term_idx[is_similar], synonym_idx[is_similar], similarity[is_similar]
