"""Per-task data structures for the trigram model: a bounded vocabulary and an Elias-Fano trie for each shard.

The model uses Dirichlet smoothing, interpolating each order with the next lower one::

    P(w | v)    = (c(v w)   + m(v)   P(w))     / (c(v)   + m(v))
    P(w | u v)  = (c(u v w) + m(u v) P(w | v)) / (c(u v) + m(u v))

Trie paths are keyed by the previous word v, then the word w, then the earlier word u. The back-off weight of the
context ``v w`` is applied as soon as w is read and cancelled out of the trigrams that follow (Heafield et al.,
"Language Model Rest Costs and Space-Efficient Storage", 2012). Costs are relative to the unigram probability P(w).
A token's cost is therefore the value of its deepest matching node, a text's costs and unigram probabilities combine
to give its probability, and a shard only needs the n-grams ending in its own bigrams to score a token.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wordtide.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    release_memory,
    split_words,
)
from wordtide.llm.elias_fano import EliasFano, pack_bits, read_bits

# Id shared by the start-of-text padding and the end-of-text token.
BOUNDARY_ID = 0
# Number of quantisation steps per power of ten of probability.
QUANTISATION_SCALE = 128

_FIRST_RARE_ID = 1 << 62
_LOW_32_BITS_MASK = (1 << 32) - 1
_PARTS_PER_SHARD = 16


class Trigrams(NamedTuple):
    earlier: np.ndarray
    previous: np.ndarray
    word: np.ndarray

    def take(self, indices: np.ndarray) -> "Trigrams":
        return Trigrams(*(ids[indices] for ids in self))

    def tally(self, counts: np.ndarray) -> tuple["Trigrams", np.ndarray]:
        """Return the distinct trigrams with their summed counts."""
        group_ids = np.zeros(len(counts), np.int64)
        for ids in (self.previous, self.word, self.earlier):
            group_ids = _dictionary_encode(group_ids << 32 | _dictionary_encode(ids))
        indices = np.empty(group_ids.max(initial=-1) + 1, np.int64)
        indices[group_ids] = np.arange(len(group_ids))
        return self.take(indices), np.bincount(group_ids, counts).astype(np.int64)


class Vocabulary(NamedTuple):
    """Maps words to ids. Common words are numbered from 1 by descending count; rare words use 62 bits of their hash."""

    hashes: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: np.ndarray,
        counts: np.ndarray,
        n_texts: int,
        n_tokens: int,
        n_types: int,
        n_shards: int,
    ):
        hash_order = np.argsort(hashes)
        count_order = np.argsort(-counts[hash_order], kind="stable")
        return cls(
            np.append(hashes[hash_order], np.iinfo(np.int64).max),
            np.append(np.argsort(count_order) + 1, _FIRST_RARE_ID),
            np.append(n_texts, counts[hash_order][count_order]),
            np.array([n_tokens, n_types, n_shards]),
        )

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, Trigrams]:
        """Return each text's token count, including the end token, and the trigram ending at each token."""
        words = split_words(texts)
        hashes = words.distinct_hashes().view(np.int64)
        positions = np.searchsorted(self.hashes, hashes)
        ids = np.where(
            self.hashes[positions] == hashes,
            self.ids[positions],
            hashes % _FIRST_RARE_ID + _FIRST_RARE_ID,
        )
        starts = counts_to_offsets(words.counts + 1)
        token_ids = np.full(starts[-1] + 2, BOUNDARY_ID)
        token_ids[concat_ranges(starts[:-1] + 2, words.counts)] = ids[words.codes]
        previous = token_ids[1:-1]
        return words.counts + 1, Trigrams(
            np.where(previous == BOUNDARY_ID, BOUNDARY_ID, token_ids[:-2]),
            previous,
            token_ids[2:],
        )

    def shards(self, trigrams: Trigrams) -> np.ndarray:
        """Hash-partition trigrams by previous word, salting frequent words with the following word to avoid skew."""
        n_tokens, _, n_shards = self.totals.tolist()
        n_salts = (
            self.count(trigrams.previous, otherwise=0)
            // max(n_tokens // n_shards // _PARTS_PER_SHARD, 1)
            + 1
        )
        return (
            _hash_ids(trigrams.previous) + _hash_ids(trigrams.word) % n_salts
        ) % n_shards

    def homes(self, rare_ids: np.ndarray) -> np.ndarray:
        """Return each rare word's home shard, which holds every bigram starting with it and therefore its count."""
        return _hash_ids(rare_ids) % self.totals[2]

    def count(self, ids: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        return np.where(
            ids < _FIRST_RARE_ID, self.counts.take(ids, mode="clip"), otherwise
        )

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities for the given word counts."""
        n_tokens, n_types, _ = self.totals.tolist()
        return (counts + 1) / (n_tokens + n_types + 1)

    def prior(self, *word_counts: np.ndarray) -> np.ndarray:
        """Return the prior weight m of the lower-order model, given the counts of a context's words.

        It follows Heaps' law, like the number of distinct words seen after a context.
        """
        expected_count = self.totals[0] * prod(map(self.probability, word_counts))
        return 50 + 4 * expected_count**0.8

    def back_off(
        self, context_counts: np.ndarray, *word_counts: np.ndarray
    ) -> np.ndarray:
        """Return a context's back-off weight, given its own count and the counts of its words."""
        return 1 / (1 + context_counts / self.prior(*word_counts))


class Level(NamedTuple):
    """The trie nodes at one depth, sorted by parent and word (Pibiri and Venturini, 2017).

    ``pointers`` holds the offset of each parent's first child. Word ids are offset by the previous parent's last
    value, which makes the whole level one increasing sequence. ``totals`` is the cumulative sum of the node counts.
    """

    pointers: EliasFano
    words: EliasFano
    totals: EliasFano

    @classmethod
    def of(cls, n_parents: int, keys: np.ndarray, counts: np.ndarray) -> "Level":
        """Build a level from sorted, distinct keys of the form ``parent << 32 | word``."""
        pointers = counts_to_offsets(np.bincount(keys >> 32, minlength=n_parents))
        gaps = np.diff(keys, prepend=0)
        first_children = pointers[pointers < len(keys)]
        gaps[first_children] = (keys[first_children] & _LOW_32_BITS_MASK) + 1
        return cls(
            EliasFano.of(pointers),
            EliasFano.of(counts_to_offsets(gaps)),
            EliasFano.of(counts_to_offsets(counts)),
        )

    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent, word id and count of every node."""
        pointers = self.pointers.values()
        words = self.words.values()
        parents = counts_to_segment_ids(np.diff(pointers))
        return (
            parents,
            words[1:] - words[pointers[parents]] - 1,
            np.diff(self.totals.values()),
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each word under its parent, or -1 if not found."""
        keys, inverse = np.unique(parents << 32 | words, return_inverse=True)
        parents, repeats = np.unique(keys >> 32, return_counts=True)
        base = self.words.at(self.pointers.at(parents))
        end = self.pointers.at(parents + 1)
        positions, is_exact = self.words.successor(
            base.repeat(repeats) + (keys & _LOW_32_BITS_MASK) + 1
        )
        return np.where(
            is_exact & (positions <= end.repeat(repeats)), positions - 1, -1
        )[inverse]


class Trie(NamedTuple):
    """The n-grams of one shard with their exact counts. Rare words are assigned shard-local ids."""

    rare_ids: np.ndarray
    levels: list[Level]

    @classmethod
    def of(
        cls, vocabulary: Vocabulary, trigrams: Trigrams, counts: np.ndarray
    ) -> "Trie":
        rare_ids = np.unique_counts(
            np.concatenate([ids[ids >= _FIRST_RARE_ID] for ids in trigrams])
        ).values
        keys, node_counts = zip(*_count_nodes(vocabulary, rare_ids, trigrams, counts))
        release_memory()
        return cls(
            rare_ids, list(map(Level.of, [1, *map(len, keys)], keys, node_counts))
        )

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> "Trie":
        sequences = [
            EliasFano(*arrays[start : start + 3]) for start in range(1, len(arrays), 3)
        ]
        return cls(
            arrays[0],
            [
                Level(*sequences[start : start + 3])
                for start in range(0, len(sequences), 3)
            ],
        )

    def arrays(self) -> list[np.ndarray]:
        return [
            self.rare_ids,
            *(
                array
                for level in self.levels
                for sequence in level
                for array in sequence
            ),
        ]

    def count(self, vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
        """Return the training counts of rare words for which this is the home shard."""
        first_level = self.levels[0]
        nodes = first_level.find(
            np.zeros_like(ids), _to_local_ids(vocabulary, self.rare_ids, ids)
        )
        return np.append(np.diff(first_level.totals.values()), 0)[nodes]

    def values(
        self, vocabulary: Vocabulary, rare_counts: np.ndarray
    ) -> list[np.ndarray]:
        """Return bit-packed first-level counts and deeper-level costs, given the training counts of ``rare_ids``."""
        return list(
            map(
                pack_bits,
                _compute_node_values(
                    vocabulary, np.append(vocabulary.counts, rare_counts), self.levels
                ),
            )
        )

    def look_up(
        self, vocabulary: Vocabulary, values: Sequence[np.ndarray], trigrams: Trigrams
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's quantised cost and the exact training count of the previous token."""
        (rows, node_counts), *deeper_levels = self._walk(vocabulary, values, trigrams)
        counts = np.zeros_like(trigrams.word)
        counts[rows] = node_counts
        counts = vocabulary.count(trigrams.previous, otherwise=counts)
        costs = quantise(vocabulary.back_off(counts, counts))
        for rows, node_costs in deeper_levels:
            costs[rows] = node_costs
        return costs, counts

    def _walk(
        self, vocabulary: Vocabulary, values: Sequence[np.ndarray], trigrams: Trigrams
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the indices of the rows that match to that depth and their node values."""
        rows = np.arange(len(trigrams.word))
        nodes = np.zeros_like(trigrams.word)
        for level, packed, ids in zip(
            self.levels, values, (trigrams.previous, trigrams.word, trigrams.earlier)
        ):
            nodes = level.find(
                nodes, _to_local_ids(vocabulary, self.rare_ids, ids[rows])
            )
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
            yield rows, read_bits(packed, nodes)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-QUANTISATION_SCALE * np.log10(probabilities)).astype(np.int16)


def merge_trigram_counts(
    partial_counts: Iterable[tuple[Trigrams, np.ndarray]], max_pending: int
) -> tuple[Trigrams, np.ndarray]:
    """Concatenate trigram counts, aggregating once over ``max_pending`` new rows are buffered. Duplicates may remain."""
    buffer, n_pending = [], 0
    for trigrams, counts in partial_counts:
        buffer.append((*trigrams, counts))
        n_pending += len(counts)
        if n_pending > max_pending:
            *ids, counts = map(np.concatenate, zip(*buffer))
            trigrams, counts = Trigrams(*ids).tally(counts)
            buffer, n_pending = [(*trigrams, counts)], 0
    *ids, counts = map(np.concatenate, zip(*buffer))
    return Trigrams(*ids), counts


def _count_nodes(
    vocabulary: Vocabulary, rare_ids: np.ndarray, trigrams: Trigrams, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the sorted node keys and their counts for each level."""
    nodes = 0
    for ids in (trigrams.previous, trigrams.word, trigrams.earlier):
        keys, nodes = np.unique(
            nodes << 32 | _to_local_ids(vocabulary, rare_ids, ids), return_inverse=True
        )
        yield keys, np.bincount(nodes, counts).astype(np.int64)


def _compute_node_values(
    vocabulary: Vocabulary, unigram_counts: np.ndarray, levels: Sequence[Level]
) -> Iterator[np.ndarray]:
    """Yield the node values for each level, given corpus-wide word counts indexed by shard-local id."""
    _, ids, _ = levels[0].nodes()
    previous_counts = unigram_counts[ids]
    previous_is_word = ids != BOUNDARY_ID
    yield previous_counts

    parents, ids, counts = levels[1].nodes()
    previous_counts, prior, word_counts = (
        previous_counts[parents],
        vocabulary.prior(previous_counts)[parents],
        unigram_counts[ids],
    )
    unigram_prob = vocabulary.probability(word_counts)
    previous_is_word = previous_is_word[parents]
    bigram_prob = (counts + prior * unigram_prob) / (previous_counts + prior)
    scale = (
        np.where(
            ids == BOUNDARY_ID,
            1,
            vocabulary.back_off(counts, previous_counts, word_counts),
        )
        / unigram_prob
    )
    yield quantise(bigram_prob * scale)

    parents, ids, counts = levels[2].nodes()
    trigram_term = (
        previous_is_word[parents]
        * counts
        / vocabulary.prior(unigram_counts[ids], previous_counts[parents])
    )
    yield quantise((bigram_prob[parents] + trigram_term) * scale[parents])


def _to_local_ids(
    vocabulary: Vocabulary, rare_ids: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Map to 32-bit shard-local ids: common words first, then the shard's rare words, then one id for unknown words."""
    rare_indices = np.flatnonzero(ids >= _FIRST_RARE_ID)
    local_ids = ids.copy()
    positions = np.searchsorted(rare_ids, ids[rare_indices])
    is_known = np.append(rare_ids, 0)[positions] == ids[rare_indices]
    local_ids[rare_indices] = len(vocabulary.counts) + np.where(
        is_known, positions, len(rare_ids)
    )
    return local_ids


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    return (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32).view(np.int64)
