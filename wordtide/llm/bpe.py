"""Byte-level BPE encoding of texts to token ids, and decoding back to text."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, normalizers

from wordtide.llm.batches import (
    to_list_array,
    map_texts,
    counts_to_offsets,
    concat_ranges,
    release_memory,
    slice_by_size,
    flatten_text_bytes,
    iter_text_slices,
    sanitize_text,
)
from wordtide.llm.merge_tree import Merges

# Byte-level pre-tokenization pattern. BPE merges never cross pre-token boundaries.
PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"

_ENCODE_BYTES = 4 << 20
_DECODE_TOKENS = 1 << 20


class Vocabulary:
    """A byte-level BPE vocabulary loaded from a ``tokenizer.json``. Truncation and padding settings are ignored."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = {
            idx: bytes(char_to_byte[c] for c in token)
            for token, idx in vocab.items()
            if token not in self._added
        }
        tokens |= {idx: token.encode() for token, idx in self._added.items()}
        self._tokens = pa.array(
            [tokens.get(idx, b"") for idx in range(max(tokens) + 2)], pa.binary()
        )
        self._recent = _build_new_unicode_char_class()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Merges are applied only once per distinct pre-token."""
        pretokens, codes = self._split(texts)
        lengths, data = flatten_text_bytes(
            pa.array(pretokens[len(self._added) :], pa.string())
        )
        lengths, ids = self._merges.apply(lengths, self._byte_ids[data])
        lengths = np.append(np.ones(len(self._added), np.int64), lengths)
        ids = np.append(list(self._added.values()), ids).astype(np.int32)

        offsets = counts_to_offsets(lengths)
        encoded = [
            ids[concat_ranges(offsets[text_codes], lengths[text_codes])]
            for text_codes in codes
        ]
        return to_list_array(
            [len(text_ids) for text_ids in encoded], np.concatenate([ids[:0], *encoded])
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_token_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
        )
        joined = pc.binary_join(to_list_array(_list_lengths(id_lists), tokens), b"")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _split(self, texts: pa.Array) -> tuple[list[str], list[np.ndarray]]:
        """Return the distinct pre-tokens (added tokens first) and each text as indices into that list."""
        default_pattern = regex.compile(
            PRETOKENIZE_PATTERN.format(letter=r"\p{L}", digit=r"\p{N}")
        )
        compat_classes = {
            "letter": rf"[\p{{L}}--{self._recent}]",
            "digit": rf"[\p{{N}}--{self._recent}]",
        }
        compat_pattern = regex.compile(
            PRETOKENIZE_PATTERN.format(**compat_classes), regex.V1
        )
        added_pattern = (
            "|".join(map(regex.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        split_on_added_tokens = regex.compile(f"({added_pattern})").split
        pretoken_to_code = defaultdict(
            count(len(self._added)).__next__, zip(self._added, count())
        )
        codes = []
        for text, has_new_chars in zip(
            texts.to_pylist(), pc.match_substring_regex(texts, self._recent).to_pylist()
        ):
            pretokens = []
            pattern = compat_pattern if has_new_chars else default_pattern
            for segment in split_on_added_tokens(text):
                pretokens += (
                    [segment]
                    if segment in self._added
                    else pattern.findall(segment, concurrent=False)
                )
            codes.append(
                np.fromiter(
                    map(pretoken_to_code.__getitem__, pretokens),
                    np.int32,
                    len(pretokens),
                )
            )
        return list(pretoken_to_code), codes


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` with the token ids of the full ``text``, without adding special tokens.

    Null or empty text gives an empty list. A special token that appears literally in the text is encoded as its id.
    Among pairs of equal rank, the leftmost is merged first. Rows are neither shuffled nor deduplicated.
    """
    token_ids = map_texts(vocabulary.encode, "array<int>", _ENCODE_BYTES)
    # Exploding a one-element array stops the optimizer from re-evaluating the UDF for every downstream reference.
    return docs.withColumn("token_ids", F.explode(F.array(token_ids)))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``token_ids``, including special tokens.

    A null or empty list gives an empty string. Null and unknown ids are skipped, and invalid UTF-8 sequences are
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        slices = slice_by_size(_list_lengths(id_lists), _DECODE_TOKENS)
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[row_slice]) for row_slice in slices]
        )

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, replacing ``text`` with ``token_ids``, ``ids_sha256`` and ``decoded``.

    The checksum is the SHA-256 of the ids as little-endian 32-bit integers, their usual storage format.
    """
    added_schema = StructType.fromDDL(
        "token_ids array<int>, ids_sha256 string, decoded string"
    )
    passthrough_schema = docs.drop("text", *added_schema.names).schema

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch[0], _ENCODE_BYTES):
                texts, *passthrough_cols = batch[row_slice].columns
                id_lists = vocabulary.encode(texts)
                digests = [
                    hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                    for ids in id_lists
                ]
                results = (
                    id_lists,
                    pa.array(digests, pa.string()),
                    vocabulary.decode(id_lists),
                )
                yield pa.record_batch(
                    [*passthrough_cols, *results],
                    [*passthrough_schema.names, *added_schema.names],
                )
            release_memory()

    input_df = docs.select(
        sanitize_text(), *(f"`{name}`" for name in passthrough_schema.names)
    )
    return input_df.mapInArrow(
        round_trip_batches,
        StructType([*passthrough_schema, *added_schema]).toNullable(),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _build_new_unicode_char_class() -> str:
    """Build a regex character class of the letters and digits newer than the Unicode version used by ``tokenizers``.

    That library treats them as symbols, so this encoder must do the same to produce identical ids.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    unmatched_chars = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), " ").normalize_str(
        all_chars
    )
    char_ranges = "".join(
        f"{run[0]}-{run[-1]}"
        for run in regex.findall(r"[\p{L}\p{N}]+", unmatched_chars)
    )
    return f"[{char_ranges}\U0010ffff]"


def _build_char_to_byte_map() -> dict[str, int]:
    """Map each vocabulary character to its byte. Space and non-printable bytes use code points from U+0100 upward."""
    code_points = count(256)
    return {
        chr(byte if chr(byte).isprintable() and byte != 32 else next(code_points)): byte
        for byte in range(256)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
