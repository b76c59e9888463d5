"""Language identification with a recurrent network that labels every byte of a text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.batches import (
    map_texts,
    matrix_to_list_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    flatten_text_bytes,
    sanitize_text,
)
from wordtide.llm.bounded import balanced_sample, hash_to_uniform
from wordtide.llm.fitting import optimize_adam
from wordtide.llm.gru import PAD, Network

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER = r"\p{L}"
_EXCERPT_CHARS = 512
_TRAINING_EXCERPT_BYTES = 48
_TRAINING_WINDOWS = 96
_WINDOWS_PER_CHUNK = 2048


class LanguageModel(NamedTuple):
    languages: list[str]
    network: Network | None

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the language probabilities of each text, averaged over all its bytes."""
        lengths, data = flatten_text_bytes(texts)
        window_counts = -(-lengths // WINDOW_BYTES)
        windows = np.full((window_counts.sum(), WINDOW_BYTES), PAD, np.uint8)
        windows.ravel()[
            concat_ranges(counts_to_offsets(window_counts)[:-1] * WINDOW_BYTES, lengths)
        ] = data

        totals = np.zeros((len(texts), len(self.languages)))
        text_ids = counts_to_segment_ids(window_counts)
        for start in range(0, len(windows), _WINDOWS_PER_CHUNK):
            chunk = slice(start, start + _WINDOWS_PER_CHUNK)
            batch = np.ascontiguousarray(windows[chunk].T)
            byte_probs = self.network.probabilities(batch)
            byte_probs *= (batch != PAD)[:, None]
            np.add.at(totals, text_ids[chunk], byte_probs.sum(0).T)
        return matrix_to_list_array(
            np.minimum(totals / np.maximum(lengths, 1)[:, None], 1)
        )


def train_languages(
    docs: DataFrame,
    max_rows: int = 20_000,
    units: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Rows with no language or no letters are ignored.

    The network is trained on one excerpt of up to 512 characters from each of at most ``max_rows`` documents, sampled
    evenly across languages by a hash of ``doc_id``. Increase ``units`` and ``steps`` for more languages.
    """
    text = sanitize_text()
    start = (
        F.floor(
            hash_to_uniform("doc_id")
            * F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(0))
        )
        + 1
    )
    sample = balanced_sample(
        docs.select("doc_id", "lang", "text").filter(text.rlike(_LETTER)),
        "lang",
        max_rows,
    )
    excerpts = sample.select(
        "lang", F.substr(text, start, F.lit(_EXCERPT_CHARS)).alias("text")
    ).toArrow()
    if not len(excerpts):
        return LanguageModel([], None)

    excerpts = excerpts.sort_by([("lang", "ascending"), ("text", "ascending")])
    languages, class_offsets, class_counts = np.unique(
        excerpts["lang"].to_numpy(), return_index=True, return_counts=True
    )
    lengths, data = flatten_text_bytes(excerpts["text"].combine_chunks())
    offsets = counts_to_offsets(lengths)
    rng = np.random.default_rng(seed)
    network = Network.random(units, len(languages), rng)

    def compute_minibatch_gradients() -> Network:
        class_ids = rng.integers(len(languages), size=_TRAINING_WINDOWS)
        rows = class_offsets[class_ids] + rng.integers(class_counts[class_ids])
        starts = offsets[rows] + rng.integers(
            np.maximum(lengths[rows] - _TRAINING_EXCERPT_BYTES, 0) + 1
        )
        positions = starts + np.arange(_TRAINING_EXCERPT_BYTES)[:, None]
        return network.gradients(
            np.where(
                positions < offsets[rows + 1], data.take(positions, mode="clip"), PAD
            ),
            class_ids,
        )

    optimize_adam(network, compute_minibatch_gradients, steps, rate=0.03)
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_probabilities``, the most likely language ``lang_pred`` and its probability ``score``.

    Only ``text`` is read. Texts of any length are scored in full, in 128-byte windows, without a shuffle. Ties are
    broken by language sort order. If the text is null or has no letters, or the model has no languages, the
    result is ``und`` with a score of 0 and null probabilities.
    """
    lang_probabilities = F.lit(None).cast("map<string,double>")
    if model.languages:
        by_language = F.map_from_arrays(
            F.lit(model.languages), map_texts(model.probabilities, "array<double>")
        )
        lang_probabilities = F.when(sanitize_text().rlike(_LETTER), by_language)
    languages = F.map_keys("lang_probabilities")
    probabilities = F.map_values("lang_probabilities")
    max_probability = F.array_max(probabilities)
    predicted_lang = F.get(
        languages, F.array_position(probabilities, max_probability).cast("int") - 1
    )
    return docs.withColumn("lang_probabilities", lang_probabilities).withColumns(
        {
            "lang_pred": F.coalesce(predicted_lang, F.lit(UNDETERMINED)),
            "score": F.coalesce(max_probability, F.lit(0.0)),
        }
    )
