"""End-to-end tests for the pipeline and the jobs. The insult and the email address used here are fictitious."""

import hashlib
import io
import pickle
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import Broadcast, cloudpickle
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, edited, generate_text, write_corpus
from tests.support import collect_rows
from wordtide.llm.__main__ import JOBS, main
from wordtide.llm.tables import DOCUMENTS_SCHEMA, read_documents
from wordtide.scratch import materialize

CLEAN_DOCS = [
    (n, generate_text(n, 60, lang), lang)
    for n in range(200)
    for lang in ["de" if n % 10 == 0 else "en"]
]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} blorgwad {generate_text(-n, 30)} blorgwad", "en")
    for n in range(200, 240)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[1][1], "en"),
    (301, edited(CLEAN_DOCS[2][1], 0, 1), "en"),
    CLEAN_DOCS[3],
]
PII_DOC = (400, f"{generate_text(400, 30, 'de')} ann@example.org", "de")
EDGE_CASE_DOCS = [(500 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
    (None, "no id", None)
]
LABELS = (
    [(n, 1, 0) for n in range(150)]
    + [(n, 1, 1) for n in range(200, 230)]
    + [(500, None, None), (None, 0, 1)]
)

DOCUMENT_JOBS = [name for name in JOBS if name.startswith("document_")]


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, PII_DOC, *EDGE_CASE_DOCS],
        LABELS,
    )
    return {
        "odd": edge_case_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("corpus")),
    }


@pytest.fixture(scope="module")
def stages(spark, folders):
    results = {}
    docs = read_documents(spark, folders["odd"])
    conflicting_columns = dict.fromkeys(
        ["score", "toxic", "kept", "spans", "rate", "quality", "domain", "token_ids"],
        F.lit("x"),
    )
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), folders["odd"])
        )
    return results


@pytest.fixture(scope="module")
def row_counts(spark, folders):
    """Row count futures by job and dataset. Small jobs spend most of their time waiting, so they run concurrently."""

    def count_rows(name, dataset):
        return JOBS[name](spark, folders[dataset]).toArrow().num_rows

    with ThreadPoolExecutor(4) as pool:
        return {
            (name, dataset): pool.submit(count_rows, name, dataset)
            for name in DOCUMENT_JOBS
            for dataset in folders
        }


def documents(df):
    return sorted(collect_rows(df, "doc_id", "text", "lang"), key=str)


def test_intermediate_stages_preserve_documents_schema(stages):
    assert all(
        df.columns == list(DOCUMENTS_SCHEMA) for df in list(stages.values())[:-1]
    )


def test_removes_labelled_and_unlabelled_toxic_documents(stages):
    assert documents(stages["toxicity"]) == sorted(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, PII_DOC, *EDGE_CASE_DOCS], key=str
    )


def test_keeps_one_document_per_duplicate_cluster(stages):
    assert documents(stages["near_dedup"]) == sorted(
        [*CLEAN_DOCS, PII_DOC, *EDGE_CASE_DOCS], key=str
    )


def test_redaction_changes_only_pii(stages):
    redacted_doc = (400, PII_DOC[1].replace("ann@example.org", "[EMAIL]"), "de")
    assert documents(stages["pii"]) == sorted(
        [*CLEAN_DOCS, redacted_doc, *EDGE_CASE_DOCS], key=str
    )
    assert stages["pii"].filter(F.length("text") != F.col("n_chars")).isEmpty()


def test_upsamples_minority_language(stages):
    languages = [lang for *_, lang in documents(stages["mixing"])]
    assert languages.count("de") / len(languages) == pytest.approx(
        0.16 / 0.63, abs=0.05
    )
    assert set(documents(stages["mixing"])) <= set(documents(stages["pii"]))


def test_encodes_every_sampled_row(stages):
    digests = [
        hashlib.sha256((text or "").encode()).hexdigest()
        for _, text, _ in documents(stages["mixing"])
    ]
    assert sorted(
        digest for (digest,) in collect_rows(stages["bpe"], "decoded_sha256")
    ) == sorted(digests)


def test_empty_corpus_produces_empty_output(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).isEmpty()


@pytest.mark.parametrize("name", DOCUMENT_JOBS)
def test_job_returns_one_row_per_document(row_counts, name):
    assert row_counts[name, "odd"].result() == len(
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, PII_DOC, *EDGE_CASE_DOCS]
    )
    assert row_counts[name, "empty"].result() == 0


def test_job_runs_from_cli(spark, folders, output):
    main(["document_shards", "--input", folders["odd"], "--output", output])
    assert (
        spark.read.parquet(output).count()
        == read_documents(spark, folders["odd"]).count()
    )


def test_pipeline_runs_from_cli(spark, folders, output):
    corpus_pipeline.main(["--input", folders["empty"], "--output", output])
    assert "token_ids" in spark.read.parquet(output).columns


def test_tasks_deserialize_without_package_installed(spark, folders, monkeypatch):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("wordtide"), name
            return super().find_class(module, name)

    captured_values = []
    original_dumps = cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda value, *args: captured_values.append(value)
        or original_dumps(value, *args),
    )
    for name in (
        "document_tokens",
        "document_likelihoods",
        "document_toxicity",
        "document_mix",
    ):
        JOBS[name](spark, folders["empty"])
    pickled_tasks = [
        original_dumps(value)
        for value in captured_values
        if not isinstance(value, Broadcast)
    ]
    assert pickled_tasks and all(
        RestrictedUnpickler(io.BytesIO(task)).load() for task in pickled_tasks
    )
