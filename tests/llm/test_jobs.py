"""Test the built-in LLM jobs and the corpus pipeline on the sample tables."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.definitions import load_sql_definition
from fitloom.llm import jobs
from fitloom.llm.tables import LABELS
from fitloom.sources.outputs import CommitStore
from fitloom.workspace import materialize, create_small_dataframe
from tests.llm.corpora import make_edge_case_documents, extract_words
from tests.llm.test_jaccard import brute_force_clusters
from tests.support import assert_same_rows, fetch, read, run_sql

JOBS = (corpus_pipeline.run, *jobs.JOBS)


@pytest.fixture(scope="module")
def docs(data) -> pd.DataFrame:
    return read(data, "documents")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.BPE_VOCABULARY)
    )


def test_document_jobs_return_one_row_per_document(runs, docs):
    for job in set(jobs.JOBS) - {jobs.similar_embeddings}:
        assert sorted(runs[job].doc_id) == sorted(docs.doc_id)


def test_quality_report_matches_sql_definition_and_labels(runs, data):
    report = runs[jobs.quality_report]
    assert_same_rows(
        pa.Table.from_pandas(report),
        run_sql(load_sql_definition(jobs.quality_report), data),
    )
    labelled = report[~report.base_failed].merge(read(data, "labels"))
    assert (labelled.kept == labelled.quality).mean() > 0.98


def test_bpe_digests_match_reference_tokenizer(runs, docs, tokenizer):
    rows = runs[jobs.bpe_round_trip].merge(docs)
    for row, encoding in zip(
        rows.itertuples(),
        tokenizer.encode_batch(rows.text.tolist(), add_special_tokens=False),
    ):
        decoded = tokenizer.decode(encoding.ids, skip_special_tokens=False)
        digests = [
            hashlib.sha256(buffer).hexdigest()
            for buffer in (np.array(encoding.ids, "<u4"), decoded.encode())
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(encoding.ids),
            *digests,
        ]


def test_nearest_neighbour_search_meets_recall_threshold(runs, data):
    vectors = read(data, "embeddings").set_index("vec_id").embedding
    result = runs[jobs.similar_embeddings]
    normed = pd.DataFrame(
        [vector / np.linalg.norm(vector) for vector in vectors], vectors.index
    )
    query_ids = vectors.index[vectors.index % 50 == 0]
    exact = {
        (qid, vec_id)
        for qid in query_ids
        for vec_id in (normed @ normed.loc[qid]).drop(qid).nlargest(5).index
    }
    assert len(result) == len(exact) and len(
        exact & set(zip(result.query_id, result.vec_id))
    ) >= 0.9 * len(exact)


def test_source_mix_upsamples_corpus_to_150_percent(runs, docs):
    mix = runs[jobs.source_mix]
    targets = mix.groupby("source").target.first()
    assert targets.sum() == pytest.approx(
        1.5 * sum(len(extract_words(text)) for text in docs.text)
    )
    assert mix.groupby("source").taken.sum().to_numpy() == pytest.approx(
        targets.to_numpy(), rel=0.05
    )
    assert (mix.taken <= 2 * mix["size"]).all()


def test_toxicity_classifier_meets_f1_threshold_on_holdout(runs, data):
    scores = runs[jobs.toxicity_scores]
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read(data, "labels"))
    assert (
        2
        * (held_out.predicted & held_out.toxic).sum()
        / (held_out.predicted + held_out.toxic).sum()
        > 0.85
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    runs, spark, data, docs, tokenizer
):
    paths = (
        CommitStore(spark, runs.path(corpus_pipeline.run, name)).latest()
        for name, _ in corpus_pipeline.STAGES
    )
    non_toxic, trimmed, deduped, mixed, encoded = (
        fetch(spark.read.parquet(path)) for path in paths
    )
    assert all(
        list(df.columns) == list(docs.columns)
        for df in (non_toxic, trimmed, deduped, mixed)
    )
    assert sorted(non_toxic.doc_id) == sorted(
        runs[jobs.toxicity_scores].query("predicted == 0").doc_id
    )

    doc_freq = (
        trimmed.text.map(lambda text: list(set(text.split("\n"))))
        .explode()
        .value_counts()
    )
    assert (
        doc_freq.max() < 5
        and len(trimmed) > 0.98 * len(non_toxic)
        and set(trimmed.doc_id) <= set(non_toxic.doc_id)
    )
    assert (trimmed.n_chars == trimmed.text.str.len()).all()
    clusters = brute_force_clusters(dict(zip(trimmed.doc_id, trimmed.text)))
    assert sorted(deduped.doc_id) == sorted(
        {cluster_id for _, cluster_id, _ in clusters}
    )

    words_before, words_after = (
        sum(len(extract_words(text)) for text in df.text) for df in (deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.01)
        and mixed.doc_id.value_counts().max() == 2
    )
    expected = tokenizer.encode_batch(
        mixed.sort_values("doc_id").text.tolist(), add_special_tokens=False
    )
    assert list(map(list, encoded.sort_values("doc_id").token_ids)) == [
        encoding.ids for encoding in expected
    ]


def test_pipeline_rerun_skips_committed_stages(runs, spark, data, monkeypatch):
    output_dir = runs.path(corpus_pipeline.run)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data, output_dir).count() == len(
        runs[corpus_pipeline.run]
    )


def test_all_stages_handle_edge_cases_and_empty_input(spark, pool, tmp_path):
    create_small_dataframe(
        spark, [(0, None, None), (None, 1, 1)], LABELS.schema
    ).write.parquet(LABELS.path(str(tmp_path)))

    def run_all_stages(condition: str) -> int:
        input_df = docs = make_edge_case_documents(spark).where(condition)
        for _, stage in corpus_pipeline.STAGES:
            assert docs.dtypes == input_df.dtypes
            docs = materialize(stage(spark, docs, str(tmp_path)))
        return docs.count()

    edge_case_count, empty_count = pool.map(run_all_stages, ["true", "false"])
    assert edge_case_count > 0 == empty_count
