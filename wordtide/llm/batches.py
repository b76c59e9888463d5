"""Helpers for processing Arrow batches of text on executors."""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and several copies of each batch are held off-heap and in the Python worker.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 8 << 20)


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose sizes sum to about ``target_size``. Always yields at least one slice."""
    total = int(sizes.sum(dtype=np.int64))
    slice_size = total // max(round(total / target_size), 1) + 1
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // slice_size)) + 1
    )
    return (
        slice(start, stop) for start, stop in pairwise([0, *boundaries, len(sizes)])
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` each, so that working memory does not depend on Spark's batch size."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, max_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array], data_type: str, max_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the sanitized ``text`` column as an Arrow UDF, one slice at a time."""

    @F.arrow_udf(data_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts, max_bytes)]
        )
        release_memory()
        return results

    return apply_to_slices(sanitize_text())


def release_memory() -> None:
    """Release freed memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: the word count per text, and all words in order as indices into ``distinct``."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    def distinct_hashes(self) -> np.ndarray:
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(
        word_lists.value_parent_indices().filter(non_empty).to_numpy(),
        minlength=len(texts),
    )
    encoded = words.filter(non_empty).dictionary_encode()
    return TokenizedTexts(counts, encoded.indices.to_numpy(), encoded.dictionary)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte length of each text and the concatenated bytes of all texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.diff(offsets),
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
