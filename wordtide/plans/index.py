"""Read, clean and merge into a stored search index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.clock import MINUTE, floor_time, parse_time
from wordtide.functions.documents import INDEXES, KEYWORDS_INDEX, to_document
from wordtide.functions.evaluation import once
from wordtide.operators.documents import KEYWORD_KEYS
from wordtide.operators.keywords import drop_stop_words
from wordtide.operators.ranking import top_k


def repair_documents(index_docs: DataFrame) -> DataFrame:
    """Extract ``sent_at, word, post_id`` from unescaped document bodies and rebuild a valid ``doc``.

    The bodies may not be valid JSON, so they are parsed with their index's regex instead.
    If a body does not match or its timestamp is invalid, ``ok`` is false and all four columns are null.
    """

    def select_by_index(expressions: list[Column]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("index_name") == i.name, e)
                for i, e in zip(INDEXES, expressions)
            )
        )

    def extract_field(group: int) -> Column:
        return select_by_index(
            [F.regexp_extract("body", index.body_shape, group) for index in INDEXES]
        )

    sent_at = select_by_index(
        [
            parse_time(F.col("stamp"), index.time_shape, index.time_pattern)
            for index in INDEXES
        ]
    )
    is_valid = F.col("sent_at").isNotNull()
    return (
        index_docs.withColumn("stamp", once(extract_field(1)))
        .withColumn("sent_at", once(sent_at))
        .withColumns(
            {
                "ok": is_valid,
                "word": F.when(is_valid, extract_field(2)),
                "number": F.when(is_valid, extract_field(3)),
            }
        )
        .withColumn("number", F.nullif("number", F.lit("")))
        .withColumn("post_id", F.col("number").try_cast("long"))
        .withColumn(
            "doc",
            F.when(
                is_valid, to_document(F.col("stamp"), F.col("word"), F.col("number"))
            ),
        )
        .drop("stamp", "number")
    )


def repair_keyword_documents(index_docs: DataFrame) -> DataFrame:
    """Filter to the keyword index and apply ``repair_documents``."""
    return repair_documents(
        index_docs.filter(F.col("index_name") == KEYWORDS_INDEX.name)
    )


def compact_entries(entries: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop stop words and deduplicate to the earliest entry per post and word, summing ``copies``.

    Entries with a null site are never merged, because post ids are not unique across boards.
    """
    null_site_key = F.when(F.col("site").isNull(), F.col("doc_id")).alias("alone")
    return (
        drop_stop_words(entries, stop_words)
        .groupBy(*KEYWORD_KEYS, null_site_key)
        .agg(
            F.min(F.struct("sent_at", "doc_id")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("first.doc_id", *KEYWORD_KEYS, "first.sent_at", "copies")
    )


def find_removed_entries(
    entries: DataFrame, compacted: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Return ``doc_id, reason`` for the entries removed by ``compact_entries``."""
    stop_word_reasons = stop_words.select(
        "word", F.lit("stop_word").alias("reason")
    ).distinct()
    removed = entries.join(compacted, "doc_id", "left_anti").join(
        stop_word_reasons, "word", "left"
    )
    return removed.select(
        "doc_id", F.coalesce("reason", F.lit("duplicate")).alias("reason")
    )


def build_index_entries(repaired_docs: DataFrame) -> DataFrame:
    """Build one entry per post and word from the repaired documents, using the earliest timestamp."""
    entries = repaired_docs.groupBy(*KEYWORD_KEYS).agg(
        F.min("sent_at").alias("indexed_at")
    )
    return entries.withColumn("action", F.lit("kept"))


def compute_entry_changes(entries: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the entries to upsert for the ``incoming`` post keywords. Repeating a merge yields no changes."""
    previous_action = F.col("action")
    action = (
        F.when(previous_action.isNull(), "inserted")
        .when(previous_action == "kept", "matched")
        .otherwise(previous_action)
    )
    is_changed = ~action.eqNullSafe(previous_action) | (
        F.col("fetched_at") < F.col("indexed_at")
    )
    return (
        incoming.join(entries, KEYWORD_KEYS, "left")
        .filter(is_changed)
        .select(
            *KEYWORD_KEYS,
            F.least("fetched_at", "indexed_at").alias("indexed_at"),
            action.alias("action")
        )
    )


def top_words(
    index_docs: DataFrame, bucket_seconds: int = 5 * MINUTE, k: int = 10
) -> DataFrame:
    """Return the top ``k`` words by document count per index and ``sent_at`` bucket, with the bucket total."""
    bucket_keys = ["index_name", "bucket_start"]
    valid_docs = (
        repair_documents(index_docs)
        .filter("ok")
        .withColumn("bucket_start", floor_time("sent_at", bucket_seconds))
    )
    counts = valid_docs.groupBy(*bucket_keys, "word").agg(F.count("*").alias("n"))
    totals = counts.groupBy(*bucket_keys).agg(F.sum("n").alias("bucket_n"))
    ranked = top_k(counts, bucket_keys, [F.desc("n"), "word"], k)
    return ranked.join(totals, bucket_keys).select(
        *bucket_keys, "rank", "word", "n", "bucket_n"
    )
