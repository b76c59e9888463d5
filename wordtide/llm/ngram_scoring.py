"""Train a trigram model on a full corpus and score texts with it.

The model grows with the corpus, so it is never collected or broadcast. It is stored as a folder of trie shards, and
n-grams are shuffled to their shard instead: with their counts for training, and with their row index for scoring.
They are packed into one message per text slice and shard, rather than one row per n-gram. Only the counts of the most
frequent words are available to every task, so each shard requests the counts of its rare words from the other shards
before computing its costs.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordtide.folders import Folder
from wordtide.llm.array_files import mmap_arrays, write_arrays
from wordtide.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    release_memory,
    slice_by_size,
    split_words,
    iter_text_slices,
    sanitize_text,
)
from wordtide.llm.ngram_trie import (
    QUANTISATION_SCALE,
    Trie,
    Trigrams,
    Vocabulary,
    merge_trigram_counts,
)
from wordtide.llm.varints import pack_runs, unpack_runs
from wordtide.scratch import materialize, new_scratch_path
from wordtide.session import default_settings

SCORES_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double"
)

_MESSAGE_SCHEMA = "shard long, slice long, earlier binary, previous binary, word binary, payload binary"
_RARE_WORDS_SCHEMA = "shard long, home long, payload binary"
_REPLY_SCHEMA = "slice long, is_roster boolean, payload binary"
_SLICE_BYTES = 4 << 20
_MESSAGE_BYTES = 1 << 20
# Sums use fixed-point integers so that they do not depend on summation order.
_BASE_SCORE_SCALE = 1 << 36
_COST_OFFSET = 16 * QUANTISATION_SCALE
# The shuffle files are no longer needed once the shards have been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def train_ngrams(
    docs: DataFrame,
    folder: str | None = None,
    shard_tokens: int = 1_500_000,
    common_words: int = 1 << 20,
) -> str:
    """Count unigrams, bigrams and trigrams in ``text``, write the model to a new shared folder and return its URI.

    Text is split on ASCII whitespace, with A to Z lowercased and one end token per row. Duplicate rows are counted
    each time, and no n-grams are pruned. ``shard_tokens`` controls the work per task and does not affect the model;
    set it as high as task memory allows, at about 200 bytes per token. At most ``common_words`` words are collected
    to the driver and assigned short ids. This does not affect scores either, as every word uses its exact count.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder or new_scratch_path(spark))
    if output_folder.exists():
        raise FileExistsError(output_folder.path)
    output_folder.create()
    model = output_folder.uri
    texts_df = docs.select(sanitize_text().alias("text"))
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        vocabulary = _build_vocabulary(texts_df, shard_tokens, common_words)
        write_arrays(f"{model}/vocabulary.arrow", vocabulary)
        n_shards = int(vocabulary.totals[2])
        placeholders_df = spark.range(n_shards).select(
            "id", F.lit(0), *[F.lit(b"")] * 4
        )
        messages_df = texts_df.mapInArrow(
            partial(_emit_trigram_counts, model), _MESSAGE_SCHEMA
        ).union(placeholders_df)

        def build_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _build_shard(model, key[0].as_py(), batches, shard_tokens)
            release_memory()
            yield _request_rare_word_counts(model, key[0].as_py())

        def lookup_counts(requests: pa.Table) -> pa.Table:
            return _lookup_rare_word_counts(model, requests)

        def finalize_shard(replies: pa.Table) -> pa.Table:
            _write_shard_values(model, replies)
            release_memory()
            return replies.select(["shard"])[:1]

        requests_df = messages_df.groupBy("shard").applyInArrow(
            build_shard, _RARE_WORDS_SCHEMA
        )
        replies_df = requests_df.groupBy("home").applyInArrow(
            lookup_counts, _RARE_WORDS_SCHEMA
        )
        # Repartition explicitly so AQE does not coalesce by size: a few bytes of replies trigger a whole shard's work.
        replies_df.repartition(n_shards, "shard").groupBy("shard").applyInArrow(
            finalize_shard, "shard long"
        ).count()
    return model


def score_ngrams(
    docs: DataFrame, model: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``n_tokens, n_known, train_tokens, base_score, score`` for every row.

    ``score`` is the log10 probability of the whole text under the trigram model, and ``base_score`` is the same under
    an add-one unigram model. ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the total number
    of training tokens. A null or empty text consists of just the end token. Ids may be null or duplicated, and
    identical texts get identical scores. A model trained on an empty table has no known tokens and scores 0. Result
    columns replace any ``keep`` columns of the same name.
    """
    scores_schema = StructType.fromDDL(SCORES_SCHEMA)
    passthrough_df = docs.select(*keep).drop(*scores_schema.names)
    messages_df = docs.select(sanitize_text(), *passthrough_df.columns).mapInArrow(
        partial(_emit_token_requests, model), _MESSAGE_SCHEMA
    )
    # Any task can open any shard, so rebalance to spread a skewed shard's messages across several tasks.
    by_shard_df = messages_df.hint("rebalance", "shard").sortWithinPartitions("shard")

    def aggregate_slice(replies: pa.Table) -> pa.Table:
        return _aggregate_scores(model, replies)

    replies_df = by_shard_df.mapInArrow(partial(_score_requests, model), _REPLY_SCHEMA)
    return replies_df.groupBy("slice").applyInArrow(
        aggregate_slice,
        StructType([*passthrough_df.schema, *scores_schema]).toNullable(),
    )


def _build_vocabulary(
    texts_df: DataFrame, shard_tokens: int, common_words: int
) -> Vocabulary:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_text_slices(batches):
            words = split_words(batch[0])
            yield pa.record_batch(
                {
                    "hash": words.distinct_hashes().view(np.int64),
                    "n": np.bincount(words.codes),
                }
            )

    counts_df = materialize(
        texts_df.mapInArrow(count_words, "hash long, n long")
        .groupBy("hash")
        .agg(F.sum("n").alias("n"))
    )
    # N tokens have fewer than sqrt(2 N) distinct word counts, so this histogram is small enough to collect.
    histogram = counts_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    frequencies = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    max_rare_count = int(frequencies[np.cumsum(n_words) > common_words].max(initial=0))
    common_counts = counts_df.filter(F.col("n") > max_rare_count).toArrow()
    n_texts = texts_df.count()
    n_tokens = int(frequencies @ n_words) + n_texts
    n_types = int(n_words.sum()) + (n_texts > 0)
    n_shards = max(ceil(n_tokens / shard_tokens), 1)
    return Vocabulary.of(
        common_counts["hash"].to_numpy(),
        common_counts["n"].to_numpy(),
        n_texts,
        n_tokens,
        n_types,
        n_shards,
    )


def _emit_trigram_counts(
    model: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _open_vocabulary(model)
    for batch in _iter_text_slices(batches):
        _, trigrams = vocabulary.trigrams(batch[0])
        yield _pack_messages(
            vocabulary, 0, *trigrams.tally(np.ones(len(trigrams.word)))
        )


def _build_shard(
    model: str, shard: int, batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> None:
    partial_counts = (
        _unpack_messages(messages)[1:]
        for batch in batches
        for messages in _iter_message_slices(batch)
    )
    trigrams, counts = merge_trigram_counts(partial_counts, 3 * shard_tokens // 2)
    release_memory()
    write_arrays(
        f"{model}/shard-{shard}.arrow",
        Trie.of(_open_vocabulary(model), trigrams, counts).arrays(),
    )


def _request_rare_word_counts(model: str, shard: int) -> pa.RecordBatch:
    """Return a shard's rare word ids, one row per home shard. A trailing empty request guarantees it gets a reply."""
    rare_ids = _open_trie(model, shard).rare_ids
    home_shards = _open_vocabulary(model).homes(rare_ids)
    distinct_homes, sizes = np.unique_counts(home_shards)
    payload = pack_runs(
        np.append(sizes, 0), rare_ids[np.argsort(home_shards, kind="stable")]
    )
    return pa.record_batch(
        {
            "shard": np.full(len(payload), shard),
            "home": np.append(distinct_homes, shard),
            "payload": payload,
        }
    )


def _lookup_rare_word_counts(model: str, requests: pa.Table) -> pa.Table:
    """Replace the word ids requested from one home shard with their counts."""
    sizes, ids = unpack_runs(requests["payload"].combine_chunks())
    counts = _open_trie(model, requests["home"][0].as_py()).count(
        _open_vocabulary(model), ids
    )
    return requests.drop_columns("payload").append_column(
        "payload", pack_runs(sizes, counts)
    )


def _write_shard_values(model: str, replies: pa.Table) -> None:
    shard = replies["shard"][0].as_py()
    vocabulary = _open_vocabulary(model)
    trie = _open_trie(model, shard)
    request_order = np.argsort(vocabulary.homes(trie.rare_ids), kind="stable")
    counts = np.empty_like(trie.rare_ids)
    counts[request_order] = unpack_runs(
        replies.sort_by("home")["payload"].combine_chunks()
    )[1]
    write_arrays(f"{model}/values-{shard}.arrow", trie.values(vocabulary, counts))


def _emit_token_requests(
    model: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each token to its shard. Each slice's passthrough columns use a negative shard id to bypass scoring."""
    vocabulary = _open_vocabulary(model)
    for slice_id, batch in enumerate(
        _iter_text_slices(batches), TaskContext.get().partitionId() << 32
    ):
        n_tokens, trigrams = vocabulary.trigrams(batch[0])
        yield _pack_messages(
            vocabulary, slice_id, trigrams, counts_to_segment_ids(n_tokens)
        )
        passthrough = batch.remove_column(0).append_column(
            "n_tokens", pa.array(n_tokens)
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, passthrough.schema) as writer:
            writer.write_batch(passthrough)
        empty_trigrams = dict.fromkeys(Trigrams._fields, [b""])
        yield pa.record_batch(
            {
                "shard": [~slice_id],
                "slice": [slice_id],
                **empty_trigrams,
                "payload": [bytes(sink.getvalue())],
            }
        )


def _score_requests(
    model: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _open_vocabulary(model)
    loaded_shard = None
    trie = None
    values = None
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["shard"].to_numpy())) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            shard = batch["shard"][start].as_py()
            if shard >= 0 and shard != loaded_shard:
                loaded_shard = shard
                trie = _open_trie(model, shard)
                values = mmap_arrays(f"{model}/values-{shard}.arrow")
            for messages in _iter_message_slices(batch[start:stop]):
                payload = (
                    messages["payload"]
                    if shard < 0
                    else _compute_row_sums(vocabulary, trie, values, messages)
                )
                is_passthrough = np.full(len(messages), shard < 0)
                yield pa.record_batch(
                    {
                        "slice": messages["slice"],
                        "is_roster": is_passthrough,
                        "payload": payload,
                    }
                )


def _compute_row_sums(
    vocabulary: Vocabulary,
    trie: Trie,
    values: list[np.ndarray],
    messages: pa.RecordBatch,
) -> pa.Array:
    """Return five values per row in each message: row index, token count, known-token count, base sum and cost sum.

    If a text's end token is treated as preceding its start, every token precedes exactly one other. Summing over the
    previous tokens, whose counts the shard has, therefore gives the same result as summing over the tokens themselves.
    """
    sizes, trigrams, row_ids = _unpack_messages(messages)
    costs, counts = trie.look_up(vocabulary, values, trigrams)
    starts = np.flatnonzero(
        np.diff(counts_to_segment_ids(sizes) << 32 | row_ids, prepend=-1)
    )
    terms = (
        np.ones(len(row_ids), bool),
        counts > 0,
        np.rint(np.log10(counts + 1) * _BASE_SCORE_SCALE),
        costs + _COST_OFFSET,
    )
    sums = np.column_stack(
        [
            row_ids[starts],
            *(np.add.reduceat(term.astype(np.int64), starts) for term in terms),
        ]
    )
    return pack_runs(
        np.diff(np.searchsorted(starts, counts_to_offsets(sizes))) * sums.shape[1],
        sums.ravel(),
    )


def _aggregate_scores(model: str, replies: pa.Table) -> pa.Table:
    train_tokens, n_types, _ = _open_vocabulary(model).totals.tolist()
    (passthrough,) = replies.filter(pc.field("is_roster"))["payload"].to_pylist()
    passthrough = pa.ipc.open_stream(passthrough).read_all()
    row_ids, *terms = (
        unpack_runs(replies.filter(~pc.field("is_roster"))["payload"].combine_chunks())[
            1
        ]
        .reshape(-1, 5)
        .T
    )
    n_scored, n_known, base_sum, cost_sum = sums = np.zeros(
        (len(terms), len(passthrough)), np.int64
    )
    for total, term in zip(sums, terms):
        np.add.at(total, row_ids, term)
    if (n_scored != passthrough["n_tokens"].to_numpy()).any():
        raise RuntimeError(
            "the input gave other rows when a task was run again; write it to a table first"
        )
    base_score = base_sum / _BASE_SCORE_SCALE - n_scored * log10(
        train_tokens + n_types + 1
    )
    scores = {
        "n_known": n_known,
        "train_tokens": np.full(len(passthrough), train_tokens),
        "base_score": base_score,
        "score": base_score + (n_scored * _COST_OFFSET - cost_sum) / QUANTISATION_SCALE,
    }
    return pa.table(dict(zip(passthrough.column_names, passthrough.columns)) | scores)


def _pack_messages(
    vocabulary: Vocabulary, slice_id: int, trigrams: Trigrams, payload: np.ndarray
) -> pa.RecordBatch:
    """Pack trigrams into one row per shard, with one payload value per trigram."""
    shard_ids = vocabulary.shards(trigrams)
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(vocabulary.totals[2])), kind="stable"
    )
    shards, sizes = np.unique_counts(shard_ids[order])
    columns = {
        name: pack_runs(sizes, ids[order])
        for name, ids in (trigrams._asdict() | {"payload": payload}).items()
    }
    return pa.record_batch(
        {"shard": shards, "slice": np.full(len(shards), slice_id), **columns}
    )


def _unpack_messages(
    messages: pa.RecordBatch,
) -> tuple[np.ndarray, Trigrams, np.ndarray]:
    sizes, payload = unpack_runs(messages["payload"])
    return (
        sizes,
        Trigrams(*(unpack_runs(messages[name])[1] for name in Trigrams._fields)),
        payload,
    )


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_text_slices(batch[0], _SLICE_BYTES)
        )
        release_memory()


def _iter_message_slices(messages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        messages[row_slice]
        for row_slice in slice_by_size(
            pc.binary_length(messages["word"]).to_numpy(), _MESSAGE_BYTES
        )
    )


def _open_trie(model: str, shard: int) -> Trie:
    return Trie.from_arrays(mmap_arrays(f"{model}/shard-{shard}.arrow"))


def _open_vocabulary(model: str) -> Vocabulary:
    return Vocabulary(*mmap_arrays(f"{model}/vocabulary.arrow"))
