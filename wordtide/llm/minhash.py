"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit Minwise Hashing", 2010), for use inside tasks."""

from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
import xxhash

from wordtide.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    counts_to_offsets,
    concat_ranges,
    split_words,
    iter_text_slices,
)

SKETCH_SCHEMA = "struct<n_shingles: long, set_key: binary, bands: array<long>, signature: array<long>>"

# The chance that two sets of exactly the threshold share no band. It falls steeply for closer ones.
FALSE_NEGATIVE_RATE = 1e-5

_SAFETY_DEVIATIONS = 5.5


class MinHash:
    """How texts are shingled, sketched and compared. The bands follow from the threshold and ``MISS_RATE``."""

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        hashes: int = 256,
        bits: int = 2,
    ):
        if (
            not 0 < percent <= 100
            or shingle_words < 1
            or hashes % 64
            or not 1 <= bits <= 16
        ):
            raise ValueError(
                "need a percentage, a shingle length, a multiple of 64 hashes and 1 to 16 bits"
            )
        self.percent = percent
        self.shingle_words = shingle_words
        self.hashes = hashes
        self.bits = bits
        self.band_rows, self.bands = _choose_band_params(percent / 100, hashes)
        factors = (
            np.random.RandomState(0).randint(
                1 << 64, size=hashes + shingle_words, dtype=np.uint64
            )
            | 1
        )
        self._hash_factors, self._place_factors = np.split(factors, [hashes])

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text, the sorted 64-bit hashes of its distinct shingles. Fewer words than a shingle's make one."""
        words = split_words(texts)
        starts = counts_to_offsets(words.counts + self.shingle_words)
        padded = np.zeros(starts[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.distinct_hashes()[
            words.codes
        ]
        shingles = sum(
            padded[at : at + starts[-1]] * factor
            for at, factor in enumerate(self._place_factors)
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _sorted_distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """For each text the size and a 128-bit digest of its set, its band keys and its packed signature."""
        sets = self.shingle_sets(texts)
        minima = self._minima(sets)
        banded = minima[:, : self.bands * self.band_rows].reshape(
            len(sets), self.bands, self.band_rows
        )
        planes = np.hstack(
            [(minima >> bit & 1).astype(bool) for bit in range(self.bits)]
        )
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_key": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "bands": matrix_to_list_array(banded.sum(axis=2).view(np.int64)),
            "signature": matrix_to_list_array(
                np.ascontiguousarray(np.packbits(planes, axis=1)).view(np.int64)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The Jaccard similarities of one signature to others, corrected for low bits that agree by chance."""
        planes = (
            (signature ^ others)
            .view(np.uint64)
            .reshape(len(others), self.bits, self.hashes // 64)
        )
        differing = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        return 1 - differing / self.hashes / (1 - 0.5**self.bits)

    def components(self, tile: pa.Table) -> np.ndarray:
        """Label the rows ``text, bands, signature`` of a tile so that those connected by links have equal labels.

        A pair must share a band, then pass the estimate, and is then confirmed on its full sets. Pairs that are
        already connected are skipped, so a group of near copies takes about one comparison per member.
        """
        bands = list_array_to_matrix(tile["bands"])
        signatures = list_array_to_matrix(tile["signature"])
        floor = self._least_estimate()
        texts = tile["text"].combine_chunks()
        sets = [
            shingles
            for part in iter_text_slices(texts)
            for shingles in self.shingle_sets(texts[part])
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sets, held, labels = (
            np.split(codes, np.cumsum(sizes)),
            np.zeros(len(distinct), bool),
            np.arange(len(tile)),
        )
        for one in range(len(tile)):
            others = one + np.flatnonzero(labels[one:] != labels[one])
            others = others[(bands[others] == bands[one]).any(axis=1)]
            others = others[self.estimate(signatures[one], signatures[others]) >= floor]
            if len(others):
                held[sets[one]] = True
                found = held[np.concatenate([sets[other] for other in others])]
                held[sets[one]] = False
                shared = np.add.reduceat(
                    found, counts_to_offsets(sizes[others])[:-1], dtype=np.int64
                )
                linked = others[
                    100 * shared >= self.percent * (sizes[one] + sizes[others] - shared)
                ]
                labels[np.isin(labels, labels[linked])] = labels[one]
        return labels

    def _minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Each set's minimum under every hash function, scrambled so that its low bits are as good as any."""
        filled = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        starts = counts_to_offsets([len(shingles) for shingles in filled])[:-1]
        values = (np.concatenate([np.zeros(0, np.uint64), *filled]) >> 32 | 1).astype(
            np.uint32
        )
        minima = [
            np.minimum.reduceat(values * factor, starts)
            for factor in self._hash_factors.astype(np.uint32)
        ]
        spread = np.column_stack(minima) * self._hash_factors
        return spread ^ spread >> 32

    def _least_estimate(self) -> float:
        """An estimate so far below the threshold that a true link all but never gets it."""
        told_apart = 1 - 0.5**self.bits
        differing = (1 - self.percent / 100) * told_apart
        return (
            self.percent / 100
            - _SAFETY_DEVIATIONS
            * sqrt(differing * (1 - differing) / self.hashes)
            / told_apart
        )


def _choose_band_params(threshold: float, hashes: int) -> tuple[int, int]:
    """The most rows per band for which enough bands fit into the hashes, and that number of bands."""
    for rows in range(min(hashes, 32), 0, -1):
        agree = min(max(threshold**rows, 1e-9), 1 - 1e-9)
        bands = ceil(log(FALSE_NEGATIVE_RATE) / log(1 - agree))
        if rows * bands <= hashes:
            return rows, bands
    raise ValueError(f"{hashes} hashes are too few for a threshold of {threshold}")


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
