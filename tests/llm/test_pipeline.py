"""End-to-end tests for the corpus pipeline. The injected email address is synthetic."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ringledger.llm.queries import KEY_VARIABLE
from ringledger.llm.tables import read_table, stored
from tests.llm.corpus import documents, make_edge_case_docs, generate_text, read_docs

EMAIL_ADDRESS = "jo.doe@mail.example.org"


@pytest.fixture(autouse=True)
def key(monkeypatch):
    monkeypatch.setenv(KEY_VARIABLE, "made-up key")


def test_each_stage_removes_only_its_target_content(spark, sample_dir):
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    toxic_ids, clean_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (1, 0)
    )
    injected_docs = {
        5001: generate_text(1, 200),
        5002: generate_text(1, 190),
        5003: f"{generate_text(2, 100)} {benchmark_text} {generate_text(3, 100)}",
        5004: f"{generate_text(4, 100)} {EMAIL_ADDRESS}",
    }
    docs_df = documents(
        spark, [*read_docs(sample_dir), *injected_docs.items(), *make_edge_case_docs()]
    )
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, sample_dir), name)
        assert docs_df.dtypes == expected_dtypes
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    non_toxic, deduped, decontaminated, redacted = stage_outputs

    assert (
        len(toxic_ids & set(non_toxic)) < 0.2 * len(toxic_ids)
        and len(clean_ids - set(non_toxic)) <= 2
    )
    assert set(injected_docs) <= set(non_toxic) and set(injected_docs) - set(
        deduped
    ) == {5002}
    assert (
        benchmark_text in deduped[5003] and benchmark_text not in decontaminated[5003]
    )
    assert EMAIL_ADDRESS in decontaminated[5004] and EMAIL_ADDRESS not in redacted[5004]
    assert redacted[5001] == injected_docs[5001] and set(
        dict(make_edge_case_docs())
    ) <= set(redacted)
    packed_df = corpus_pipeline.packing(spark, docs_df, sample_dir)
    assert packed_df.filter("piece = 0").count() == docs_df.count()


def test_pipeline_runs_with_empty_labels_and_benchmark(spark, sample_dir, tmp_path):
    for name in ("labels", "benchmark"):
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    docs = pa.table({"doc_id": [1, 2, 3], "text": [None, "a", "A"], "lang": ["en"] * 3})
    pq.write_table(docs, tmp_path / "documents.parquet")
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert [(piece.doc_id, piece.length, piece.sequence_id) for piece in pieces] == [
        (1, 1, 0),
        (2, 2, 0),
    ]
    assert pieces[0].ids_crc32 == zlib.crc32(bytes(4))
