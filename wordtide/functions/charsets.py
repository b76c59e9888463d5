"""Charset decoding for page bodies. Invalid bytes are replaced with U+FFFD instead of failing the job."""

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "\ufffd"

# Python workers buffer each Arrow batch. At the default limit of 64 MB, their memory would grow with task size.
DECODING_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 20)}

# The Hangul filler character and its EUC-KR encoding.
_HANGUL_FILLER = "\u3164"
_HANGUL_FILLER_BYTES = b"\xa4\xd4"

_CHUNK_CHARS = 256 << 10


def is_supported_charset(charset: Column) -> Column:
    return _is_utf8(charset) | _is_euc_kr(charset)


def decode(body: Column, charset: Column) -> Column:
    """Decode a binary body to a string, or null if the charset is unsupported. A null charset defaults to UTF-8.

    Spark has no lenient EUC-KR decoder, so only EUC-KR bodies are sent to a Python UDF. The UDF yields small
    chunks, because decoding a whole batch at once uses many times its size in memory. Run the query with
    ``DECODING_DEFAULTS`` to limit the size of the input batches as well.
    """

    def decode_euc_kr(raw: bytes) -> str:
        # Python's codec treats the filler as the start of an eight-byte composed syllable, so handle it separately.
        decoder, (*segments, tail) = codecs.getincrementaldecoder("euc_kr")(
            "replace"
        ), raw.split(_HANGUL_FILLER_BYTES)
        parts = []
        for segment in segments:
            parts.append(decoder.decode(segment + _HANGUL_FILLER_BYTES[:1]))
            if decoder.getstate()[0]:
                decoder.reset()
                parts.append(_HANGUL_FILLER)
            else:
                parts.append(decoder.decode(_HANGUL_FILLER_BYTES[1:]))
        return "".join([*parts, decoder.decode(tail, final=True)])

    @F.arrow_udf("string")
    def decode_euc_kr_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in batches:
            texts, n_chars = [], 0
            for n_processed, raw in enumerate(bodies, 1):
                texts.append(decode_euc_kr(raw.as_py()) if raw.is_valid else None)
                n_chars += len(texts[-1] or "")
                if n_chars >= _CHUNK_CHARS or n_processed == len(bodies):
                    yield pa.array(texts, pa.string())
                    texts, n_chars = [], 0

    euc_kr_text = decode_euc_kr_udf(F.when(_is_euc_kr(charset), body))
    return F.when(_is_utf8(charset), F.make_valid_utf8(body.cast("string"))).otherwise(
        euc_kr_text
    )


def _is_utf8(charset: Column) -> Column:
    return charset.isNull() | charset.rlike(r"(?i)\AUTF-8\z")


def _is_euc_kr(charset: Column) -> Column:
    return charset.rlike(r"(?i)\AEUC-KR\z")
