"""Document fingerprints from spot signatures (Theobald et al., "SpotSigs", 2008), using only Spark SQL functions.

A spot signature is an anchor (a stop word such as an article) plus a chain of the content words that follow it.
Anchors are frequent in prose and rare in menus or adverts, so signatures capture a page's main content rather than
its boilerplate. Two sets can be similar only if their sizes are, so length filtering prunes most comparisons.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.batches import sanitize_text
from wordtide.llm.expressions import is_in_set, let
from wordtide.llm.linking import (
    assign_blocks_by_leader,
    find_components,
    assign_tiles,
    filter_shared_buckets,
    propagate_components_to_duplicates,
)
from wordtide.operators.summaries import aggregate_for_skew_join
from wordtide.scratch import materialize

# Articles and forms of "be" and "have" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une du est sont ont
    el los las una es son fue ha
    """.split())
# Other function words in those languages, which are skipped when building chains.
FUNCTION_WORDS = tuple("""
    of and to in that it on for with as by at this from or not
    und von zu mit sich auf für im nicht als auch
    de et en que pour dans qui au sur par pas avec
    y se del por con no para su al
    """.split())

BLOCK_SIGNATURES = 20_000

_SIGNATURES_PER_ROW = 100
# Prose has an anchor about every ten words. Much sparser anchors, e.g. only in a list's footer, are not representative.
_MAX_WORDS_PER_ANCHOR = 25


@dataclass(frozen=True)
class SpotSignatureConfig:
    """Anchors, function words to skip, the stride between content words (``distance``) and the ``chain`` length."""

    anchors: Sequence[str] = ANCHORS
    function_words: Sequence[str] = FUNCTION_WORDS
    distance: int = 1
    chain: int = 2

    def signatures(self, text: Column) -> Column:
        """Return the distinct spot signatures of the full text as sorted 48-bit hashes, ignoring case and punctuation.

        Chains are truncated at the end of the text. If a text has too few anchors for its length, every word is used
        as an anchor. A text without words gets a single signature, and only a null or empty text gets none.
        """
        text = F.coalesce(text, F.lit(""))
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        fallback = F.when(text == "", F.array()).otherwise(F.array(F.xxhash64(text)))
        spots = let(
            words,
            lambda tokens: F.when(F.size(tokens) == 0, fallback).otherwise(
                self._spots(tokens)
            ),
        )
        return F.sort_array(
            F.array_distinct(
                F.transform(spots, lambda spot: F.shiftrightunsigned(spot, 16))
            )
        )

    def _spots(self, words: Column) -> Column:
        stop_words = [*self.anchors, *self.function_words]

        def hash_spot(anchor: Column, content_words: Column, offset: Column) -> Column:
            chain_words = (
                F.get(content_words, offset + step * self.distance - 1)
                for step in range(1, self.chain + 1)
            )
            return F.xxhash64(anchor, *chain_words)

        def build_spots(content_words: Column) -> Column:
            stop_word_indices = F.array_compact(
                F.transform(
                    words, lambda word, i: F.when(is_in_set(word, stop_words), i)
                )
            )
            # The n-th stop word, at index i, is preceded by i - n content words.
            anchor_spots = F.transform(
                stop_word_indices,
                lambda i, n: F.when(
                    is_in_set(words[i], self.anchors),
                    hash_spot(words[i], content_words, i - n),
                ),
            )
            fallback_spots = F.transform(
                words, lambda word, i: hash_spot(word, words, i + 1)
            )
            min_anchors = F.size(words) / _MAX_WORDS_PER_ANCHOR
            return let(
                F.array_compact(anchor_spots),
                lambda spots: F.when(F.size(spots) >= min_anchors, spots).otherwise(
                    fallback_spots
                ),
            )

        return let(
            F.filter(words, lambda word: ~is_in_set(word, stop_words)), build_spots
        )


def fingerprint(signatures: Column) -> Column:
    """Serialise a signature set as space-separated hexadecimal numbers."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(size: Column, percent: int) -> Column:
    """Bucket set sizes so that sets with at least ``percent`` similarity fall in the same or adjacent partitions."""
    return F.floor(F.log(F.greatest(size, F.lit(1))) / log(100.01 / percent))


def pruned_jaccard(left: Column, right: Column, percent: int) -> Column:
    """Return the Jaccard similarity of two signature sets, short-circuiting to 0 if their sizes rule out ``percent``.

    Two empty sets are equal and score 1.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))
    jaccard = let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size < percent / 100, 0.0)
        .otherwise(jaccard)
    )


def fingerprint_documents(
    docs: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Add or replace the ``signatures`` and ``fingerprint`` columns, computed from ``text`` without a shuffle.

    Identical texts have identical fingerprints in any corpus. A null or empty text has an empty fingerprint.
    """
    signatures_df = docs.withColumn("signatures", config.signatures(sanitize_text()))
    return signatures_df.withColumn("fingerprint", fingerprint(F.col("signatures")))


def match_documents(
    docs: DataFrame,
    percent: int = 80,
    config: SpotSignatureConfig = SpotSignatureConfig(),
    block_signatures: int = BLOCK_SIGNATURES,
) -> DataFrame:
    """Cluster documents by signature Jaccard similarity, returning ``doc_id, component_id, kept`` for every row.

    The result is exact, and the ``percent`` threshold is inclusive. Identical sets are deduplicated first. The rest
    are compared only if they are in the same or adjacent length partitions and share one of their rarest signatures
    (prefix filtering), which holds for every matching pair.
    Rows with a null id or an empty set match nothing, and duplicate rows each get the same result.
    ``block_signatures`` controls the size of the tiles in which sets are compared, and never affects the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be a percentage above 0")
    signatures = config.signatures(sanitize_text()).alias("signatures")
    signatures_df = materialize(docs.select(F.col("doc_id").cast("long"), signatures))
    keyed_df = signatures_df.withColumn(
        "set_key", F.unhex(F.md5(fingerprint(F.col("signatures"))))
    )
    is_matchable = F.col("doc_id").isNotNull() & (F.size("signatures") > 0)
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.first("signatures").alias(
        "signatures"
    )
    deduped_df = materialize(
        keyed_df.filter(is_matchable).groupBy("set_key").agg(*dedup_aggs)
    )

    bucket_members_df = filter_shared_buckets(materialize(_index(deduped_df, percent)))
    weights_df = deduped_df.groupBy("doc_id").agg(
        F.sum(F.size("signatures") + _SIGNATURES_PER_ROW).alias("weight")
    )
    blocks_df = assign_blocks_by_leader(bucket_members_df, weights_df, block_signatures)

    def find_edges(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return match_within_tiles(
            assign_tiles(blocks_df, block_signatures, left_df, right_df).join(
                deduped_df, "doc_id"
            ),
            percent,
        )

    components_df = find_components(bucket_members_df, find_edges)
    duplicates_df = keyed_df.filter(is_matchable).join(
        deduped_df.select("set_key", F.col("doc_id").alias("original")), "set_key"
    )
    unmatchable_df = signatures_df.filter(~is_matchable).select("doc_id", F.lit(None))
    return propagate_components_to_duplicates(
        duplicates_df.select("doc_id", "original").union(unmatchable_df), components_df
    )


def match_within_tiles(tiled_df: DataFrame, percent: int) -> DataFrame:
    """Return ``item, other`` edges connecting each tile's matching sets, given ``block, party, doc_id, signatures``.

    Each tile is collected into one row, where each set in turn propagates its component label to the later sets it
    matches. Sets that already share a label are not compared, and each set emits at most one edge.
    """
    ids, sets = F.col("ids"), F.col("sets")

    def propagate_label(labels: Column, i: Column) -> Column:
        def is_match(label: Column, j: Column) -> Column:
            is_candidate = (j > i) & (label != labels[i])
            return is_candidate & (
                pruned_jaccard(sets[i], sets[j], percent) >= percent / 100
            )

        def relabel(matched_labels: Column) -> Column:
            return F.transform(
                labels,
                lambda label: F.when(
                    F.array_contains(matched_labels, label), labels[i]
                ).otherwise(label),
            )

        return let(F.filter(labels, is_match), relabel)

    tile = F.sort_array(F.collect_list(F.struct("doc_id", "signatures")))
    grouped_df = tiled_df.groupBy("block", "party").agg(
        tile["doc_id"].alias("ids"), tile["signatures"].alias("sets")
    )
    labels = F.aggregate(F.sequence(F.lit(0), F.size(ids) - 1), ids, propagate_label)
    return (
        grouped_df.select(F.inline(F.arrays_zip(ids, labels)))
        .toDF("item", "other")
        .filter("item != other")
    )


def _index(deduped_df: DataFrame, percent: int) -> DataFrame:
    """Build a ``bucket, doc_id`` inverted index per length partition, pruned to each set's rarest signatures.

    Signatures are ranked by descending frequency, so those unique to a single set need not be ranked at all.
    """
    size = F.col("size")
    postings_df = deduped_df.select(
        "set_key",
        "doc_id",
        F.size("signatures").cast("long").alias("size"),
        F.explode("signatures").alias("signature"),
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("set_key").orderBy(F.desc("count"), "signature"))
        .cast("long")
    )
    shared_df = aggregate_for_skew_join(
        postings_df, "signature", count=F.count("*")
    ).filter(F.col("count") > 1)
    rarest_df = (
        postings_df.join(shared_df, "signature")
        .withColumn("place", rank)
        .filter(100 * F.col("place") >= percent * size)
    )
    buckets = (
        F.xxhash64("signature", length_partition(size, percent) + offset)
        for offset in (0, 1)
    )
    return rarest_df.select(F.explode(F.array(*buckets)).alias("bucket"), "doc_id")
