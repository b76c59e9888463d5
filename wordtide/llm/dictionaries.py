"""A pair of Zstandard dictionaries that classify text by comparing the compressed size of each window.

Zstandard's built-in trainer selects frequent content. Toxic text consists mostly of ordinary words, so it would give
two dictionaries that differ only by noise. These are trained contrastively instead: the toxic dictionary holds words
with discriminative stems, and the ordinary dictionary holds similar non-toxic words (hard negatives).
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from wordtide.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    flatten_text_bytes,
)

WINDOW_BYTES = 40

_SPACE = ord(" ")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_MIN_MATCH = 5
_MAX_STEM_BYTES = 24
_DICTIONARY_BYTES = 60_000
# Minimum toxic document frequency, lift and log-likelihood ratio for a stem to count as discriminative.
_MIN_TEXTS, _MIN_LIFT, _MIN_SURPRISE = 3, 8, 5
# Cap on the words one text contributes to a stem's count, and the discount on a text per stem selected from it.
_WORDS_PER_TEXT, _DISCOUNT = 4, 0.25
# Pad each window: Zstandard stores a block raw unless it saves several bytes, and skips matching in its last eight.
_OPENING, _CLOSING = bytes(16), bytes(range(1, 9))


class CompressionDictionaries(NamedTuple):
    toxic: bytes
    ordinary: bytes

    def gains(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the window count per text, and the bytes saved per window by the toxic dictionary over the ordinary."""
        counts, windows = _split_into_windows(texts)
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(_create_compressor(content), windows)), int, len(windows)
            )
            for content in self
        )
        return counts, ordinary_sizes - toxic_sizes


class _StemStats(NamedTuple):
    surprise: float
    stem: bytes
    texts: list[int]


def train_dictionaries(
    toxic_texts: pa.Array, ordinary_texts: pa.Array
) -> CompressionDictionaries:
    """Train both dictionaries. They are identical if no discriminative stems are found."""
    toxic_postings = defaultdict(list)
    for text_id, words in enumerate(_iter_word_sets(toxic_texts)):
        for word in words:
            toxic_postings[word].append(text_id)
    ordinary_counts = Counter(
        word for words in _iter_word_sets(ordinary_texts) for word in words
    )
    stems = _select_discriminative_stems(
        _find_toxic_stem_candidates(toxic_postings, ordinary_counts), len(toxic_texts)
    )
    toxic_words = _sort_by_frequency(
        {
            word: len(text_ids)
            for word, text_ids in toxic_postings.items()
            if stems & {*_get_stems(word)}
        }
    )
    for word in toxic_words:
        del ordinary_counts[word]
    hard_negatives = _find_hard_negatives(
        toxic_words, _sort_by_frequency(ordinary_counts)
    )
    # Both dictionaries end with the hard negatives, so matching one costs exactly the same under either.
    return CompressionDictionaries(
        _build_dictionary_content(toxic_words)
        + _build_dictionary_content(hard_negatives),
        _build_dictionary_content(hard_negatives),
    )


def _sort_by_frequency(word_counts: Mapping[bytes, int]) -> list[bytes]:
    return sorted(sorted(word_counts), key=word_counts.get, reverse=True)


def _build_dictionary_content(words: list[bytes]) -> bytes:
    """Concatenate space-padded words, delimited by a byte that never occurs in UTF-8."""
    return (
        b"".join(b"\xff %b " % word for word in words)[:_DICTIONARY_BYTES] + b"\xff" * 8
    )


def _find_toxic_stem_candidates(
    toxic_postings: Mapping[bytes, list[int]], ordinary_counts: Counter
) -> Iterator[_StemStats]:
    """Yield word prefixes that are overrepresented in toxic texts, pooling the counts of words that share a prefix."""
    n_toxic = sum(map(len, toxic_postings.values()))
    toxic_prior = (n_toxic + 1) / (n_toxic + ordinary_counts.total() + 2)
    for _, words in groupby(
        sorted([*toxic_postings, *ordinary_counts]),
        key=lambda word: word[: _MIN_MATCH - 1],
    ):
        stem_postings = defaultdict(list)
        ordinary_stem_counts = Counter()
        for word in set(words):
            for stem in _get_stems(word):
                stem_postings[stem] += toxic_postings.get(word, ())
                ordinary_stem_counts[stem] += ordinary_counts[word]
        for stem, text_ids in stem_postings.items():
            if len(set(text_ids)) >= _MIN_TEXTS:
                text_ids = [
                    text_id
                    for text_id, n in Counter(text_ids).items()
                    for _ in range(min(n, _WORDS_PER_TEXT))
                ]
                if len(text_ids) / toxic_prior >= _MIN_LIFT * ordinary_stem_counts[
                    stem
                ] / (1 - toxic_prior):
                    yield _StemStats(
                        _log_likelihood_ratio(
                            len(text_ids), ordinary_stem_counts[stem], toxic_prior
                        ),
                        stem,
                        sorted(text_ids),
                    )


def _select_discriminative_stems(
    candidates: Iterable[_StemStats], n_texts: int
) -> set[bytes]:
    """Greedily select stems by descending log-likelihood ratio, discounting texts covered by earlier selections.

    This excludes rare words that near-duplicates of a single toxic text happen to share.
    """
    selected, coverage = set(), np.ones(n_texts)
    for llr, stem, text_ids in sorted(
        candidates, key=lambda stats: (-stats.surprise, stats.stem)
    ):
        if (
            selected.isdisjoint(_get_stems(stem.strip()))
            and llr * np.mean(1 / coverage[text_ids]) >= _MIN_SURPRISE
        ):
            selected.add(stem)
            coverage[text_ids] += _DISCOUNT
    return selected


def _log_likelihood_ratio(n_toxic: int, n_ordinary: int, toxic_prior: float) -> float:
    return sum(
        n * log(n / (n_toxic + n_ordinary) / p)
        for n, p in ((n_toxic, toxic_prior), (n_ordinary, 1 - toxic_prior))
        if n
    )


def _find_hard_negatives(
    toxic_words: list[bytes], ordinary_words: Iterable[bytes]
) -> list[bytes]:
    """For each substring of a toxic word, select the first ordinary word that contains it, if any."""
    uncovered, hard_negatives = {
        substring
        for word in toxic_words
        for substring in _get_substrings(word, _MAX_STEM_BYTES)
    }, []
    shortest = {substring for substring in uncovered if len(substring) == _MIN_MATCH}
    for word in ordinary_words:
        if not shortest.isdisjoint(_get_substrings(word, _MIN_MATCH)) and (
            matches := uncovered & _get_substrings(word, _MAX_STEM_BYTES)
        ):
            hard_negatives.append(word)
            uncovered -= matches
    return hard_negatives


def _get_stems(word: bytes) -> list[bytes]:
    padded = b" %b " % word
    return [padded[:size] for size in range(_MIN_MATCH, len(padded) + 1)]


def _get_substrings(word: bytes, max_length: int) -> set[bytes]:
    padded = b" %b " % word
    return {
        padded[start : start + size]
        for size in range(_MIN_MATCH, max_length + 1)
        for start in range(len(padded) - size + 1)
    }


def _iter_word_sets(texts: pa.Array) -> Iterator[set[bytes]]:
    for i in range(len(texts)):
        _, data = _normalize_texts(texts[i : i + 1])
        yield {word[:_MAX_STEM_BYTES] for word in data.split()}


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Lowercase each text, pad it with spaces and replace ASCII punctuation with spaces."""
    lengths, data = flatten_text_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
        )
    )
    return lengths, data.tobytes().translate(_ASCII_PUNCTUATION_TO_SPACE)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Split each text into windows, aligning each boundary to a nearby space where possible."""
    lengths, data = _normalize_texts(texts)
    counts = -(-lengths // WINDOW_BYTES)
    offsets = counts_to_offsets(lengths)
    space_positions = np.flatnonzero(np.frombuffer(data, np.uint8) == _SPACE)
    text_ids = counts_to_segment_ids(counts)
    nominal_starts = offsets[text_ids] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(counts), counts
    )
    starts = np.minimum(
        space_positions[np.searchsorted(space_positions, nominal_starts)],
        nominal_starts + _MAX_STEM_BYTES,
    )
    stops = np.minimum(np.append(starts[1:] + 1, len(data)), offsets[text_ids + 1])
    return counts, [
        _OPENING + data[start:stop] + _CLOSING
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _create_compressor(content: bytes) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=_MIN_MATCH,
        window_log=17,
        hash_log=16,
        chain_log=17,
        search_log=5,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
