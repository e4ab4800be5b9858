from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    apply_random_edits,
    edge_case_rows,
    random_paragraph,
    with_conflicting_columns,
)
from tests.support.tables import write_parquet
from tillroll.llm import queries
from tillroll.runtime.scratch import materialize


def write_corpus(data_dir, rows, labels, benchmark_items) -> str:
    documents = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    write_parquet(data_dir / "documents.parquet", documents, schema)
    write_parquet(data_dir / "labels.parquet", labels, "doc_id bigint, quality int")
    write_parquet(
        data_dir / "benchmark.parquet", benchmark_items, "item_id bigint, text string"
    )
    return str(data_dir)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    rng = Random(11)
    passage = random_paragraph(rng, 60)
    benchmark_text = random_paragraph(rng, 30)
    original = random_paragraph(rng, 200)
    clean = {i: random_paragraph(rng, rng.randint(30, 300)) for i in range(60)}
    low_quality = {
        100 + i: random_paragraph(rng, 80).replace(" ", "### ") for i in range(30)
    }
    injected = {
        200: original,
        201: apply_random_edits(rng, original, 1),
        202: original,
        203: f"{random_paragraph(rng, 90)}\n{passage}",
        204: f"{passage}\n{(unique_suffix := random_paragraph(rng, 90))}",
        205: f"{random_paragraph(rng, 50)} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality] + [
        (doc_id, 1) for doc_id, _ in edge_case_rows(0)
    ]
    data_dir = write_corpus(
        tmp_path,
        [*(clean | low_quality | injected).items(), *edge_case_rows()],
        labels,
        [(1, benchmark_text)],
    )

    docs = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        "kept",
        "score",
        "contaminated",
    )
    expected_dtypes, stage_texts = docs.dtypes, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == expected_dtypes
        stage_texts.append(
            {
                row.doc_id: row.text
                for row in docs.where("doc_id BETWEEN 0 AND 999").collect()
            }
        )

    assert stage_texts[0] == clean | injected
    assert stage_texts[1] == {
        doc_id: text
        for doc_id, text in stage_texts[0].items()
        if doc_id not in (201, 202)
    }
    assert stage_texts[2] == stage_texts[1] | {204: f"\n{unique_suffix}"}
    assert stage_texts[3] == {
        doc_id: text for doc_id, text in stage_texts[2].items() if doc_id != 205
    }
    assert docs.where("NOT n_chars <=> length(text)").isEmpty()
    packed_df = corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, data_dir)
    assert sorted(packed_df.where("piece = 0").select("doc_id").collect()) == sorted(
        docs.select("doc_id").collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )


@pytest.mark.parametrize("job", [queries.document_shards, queries.line_quality])
def test_native_jobs_avoid_python_udfs_and_cross_joins(spark, shared_data, job):
    plan = (
        job(spark, str(shared_data / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
