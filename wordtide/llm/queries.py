"""Corpus jobs. Each applies one operator, with its production parameters, to the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import bpe
from wordtide.llm.domains import (
    DomainClassifier,
    classify_domains,
    train_domain_classifier,
)
from wordtide.llm.language_id import identify_languages, train_languages
from wordtide.llm.minhash import MinHash
from wordtide.llm.mixing import assign_copy_counts, fit_mixture
from wordtide.llm.near_duplicates import find_near_duplicates
from wordtide.llm.neighbours import with_next_document
from wordtide.llm.ngram_scoring import score_ngrams, train_ngrams
from wordtide.llm.pii import find_personal_data, train_span_model
from wordtide.llm.pii_labelers import STRICT_FORMATS
from wordtide.llm.sharding import write_shards
from wordtide.llm.spans import listing
from wordtide.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint,
    length_partition,
    match_documents,
    pruned_jaccard,
)
from wordtide.llm.tables import read_documents, read_embeddings, read_labels
from wordtide.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from wordtide.llm.vector_search import quantise, top_inner_products
from wordtide.scratch import materialize, new_scratch_path

SHARDS = 64
TOKENIZER_FILE = "byte_bpe_50k.json"
# High-quality documents form one domain per language; low-quality documents share a single domain.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.47, "de": 0.16, "es": 0.16, "fr": 0.16, LOW_QUALITY: 0.05}
# Minimum Jaccard similarity, in percent. Fingerprints whose sizes make it unreachable are not compared.
LEAST_LIKENESS = 10


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards, by default in the shared scratch directory, and return the shard assignments.

    Returns ``doc_id, shard, slot, n_bytes``, as read back from the files.
    """
    sharded_df = write_shards(
        read_documents(spark, data_dir),
        output or new_scratch_path(spark),
        range(SHARDS),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded_df.select("doc_id", "shard", "slot", n_bytes.alias("n_bytes"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, and measure its similarity to an edited copy and to an unrelated document.

    In the edited copy, the last third is replaced by the beginning of the next document in descending order of id.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, and the
    ``length_partition`` in which the document is indexed for matching at 80%.
    """
    config = SpotSignatureConfig()
    signatures = F.col("signatures")
    n_chars = F.length("text")
    edit_length = F.floor(n_chars / 3).cast("int")
    paired_df = with_next_document(
        read_documents(spark, data_dir), signatures=config.signatures(F.col("text"))
    )
    edited_df = paired_df.withColumn(
        "edited",
        F.concat(
            F.left("text", n_chars - edit_length), F.left("next_text", edit_length)
        ),
    )
    return edited_df.withColumn(
        "edited_signatures", config.signatures(F.col("edited"))
    ).select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(signatures).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        pruned_jaccard(signatures, F.col("edited_signatures"), LEAST_LIKENESS).alias(
            "near_edited"
        ),
        pruned_jaccard(signatures, F.col("next_signatures"), LEAST_LIKENESS).alias(
            "near_next"
        ),
        length_partition(F.size(signatures), percent=80).alias("length_partition"),
    )


def document_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 80% fingerprint similarity, such as one article with different page boilerplate.

    Returns ``doc_id, component_id, kept``.
    """
    return match_documents(read_documents(spark, data_dir), percent=80)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a sampling rate so that each domain reaches its target share of tokens.

    Returns ``doc_id, source, n_tokens``, the most likely ``domain`` with its ``posterior``, and ``rate, copies``.
    """
    docs = read_documents(spark, data_dir)
    classifier = build_domain_classifier(docs, read_labels(spark, data_dir))
    classified_df = materialize(
        classify_domains(docs, classifier).select(
            "doc_id", "source", "n_tokens", "posteriors"
        )
    )
    mixture_df = assign_copy_counts(
        classified_df, fit_mixture(classified_df, classifier.domains, DOMAIN_WEIGHTS)
    )
    max_posterior = F.array_max("posteriors")
    domain_names = F.lit(classifier.domains).cast("array<string>")
    domain = F.get(
        domain_names, F.array_position("posteriors", max_posterior).cast("int") - 1
    ).alias("domain")
    return mixture_df.select(
        "doc_id",
        "source",
        "n_tokens",
        domain,
        max_posterior.alias("posterior"),
        "rate",
        "copies",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on four of five folds of the labels, and score every document.

    Returns ``doc_id, held_out, score, predicted``.
    """
    docs = read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, build_toxicity_model(docs, read_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds, and score every document with it and with a unigram baseline.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    """
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, of=7))
    return score_ngrams(
        docs, train_ngrams(docs.filter(~F.col("held_out"))), keep=["doc_id", "held_out"]
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose five-word shingles have a Jaccard similarity of at least 85%.

    Returns ``doc_id, n_shingles, component_id, kept``.
    """
    return find_near_duplicates(read_documents(spark, data_dir), MinHash(percent=85))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four of five folds, and predict the language of every document.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(0, of=5))
    model = train_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    encoded_df = round_trip(read_documents(spark, data_dir), tokenizer)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 20, find the 20 others with the largest integer inner product.

    Returns ``query_id, rank, vec_id, score``.
    """
    vectors = quantise(read_embeddings(spark, data_dir), scale=64)
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document, using a model fitted on the whole corpus.

    Returns ``doc_id``, the strict-format span counts ``n_email, n_ip, n_card, n_phone``, the hash ``base_sha256``
    of those spans in serialised form, and all ``spans`` serialised as ``kind:start:end,...``.
    """

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    strict_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(docs, train_span_model(docs)).select(
        "doc_id",
        *map(count_spans, STRICT_FORMATS),
        F.sha2(listing(strict_spans), 256).alias("base_sha256"),
        listing(F.col("spans")).alias("spans"),
    )


def build_domain_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS`` from quality labels and document languages."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled_df = (
        labels.select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id", "lang"), "doc_id")
    )
    return train_domain_classifier(
        docs, materialize(labelled_df.select("doc_id", domain.alias("domain")))
    )


def build_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on all labels except the held-out fold (one of five)."""
    return train_toxicity(docs, labels.filter(~in_fold(0, of=5)))


def round_trip(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Run ``bpe.encode_and_decode`` and add ``n_tokens`` and ``decoded_sha256``.

    The tokenizer file defaults to ``byte_bpe_50k.json`` under the path in the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = bpe.Vocabulary(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    derived_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return bpe.encode_and_decode(docs, vocabulary).withColumns(derived_columns)


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
