import json

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from wickline.llm import queries


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    tables = [queries.read_corpus_table(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, tables[-1], sample_dir).write.parquet(str(tmp_path / name))
        tables.append(spark.read.parquet(str(tmp_path / name)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        collect_rows(table.select("doc_id", "text")) for table in tables[:-1]
    )

    accepted_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, sample_dir)
        .where("predicted = 1")
        .collect()
    }
    assert_same_rows(filtered, [row for row in raw if row[0] in accepted_ids])
    keep_ids = {keep_id for _, keep_id, *_ in brute_force.copies(filtered)}
    assert_same_rows(exact_deduped, [row for row in filtered if row[0] in keep_ids])
    canonical_ids = {
        canonical_id
        for *_, canonical_id in brute_force.find_near_duplicate_groups(
            exact_deduped, 5, 0.8
        )
    }
    assert_same_rows(
        near_deduped, [row for row in exact_deduped if row[0] in canonical_ids]
    )
    assert (
        len(raw)
        > len(filtered)
        > len(exact_deduped)
        > len(near_deduped)
        > len(set(mixed))
        < len(mixed)
    )
    assert set(mixed) < set(near_deduped)

    assert_same_rows(
        tables[-1].where("n_tokens > 0").select("doc_id"), [row[:1] for row in mixed]
    )
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), tables[-1])


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows, "source")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    output_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()
    ]
    assert [output_ids.count(doc_id) for doc_id in (1, 6, 7, 8, 20, 22, 50, 51)] == [
        0,
        0,
        *[bool(rows), 0] * 3,
    ]


def test_failed_run_resumes_after_last_committed_stage(spark, tmp_path, monkeypatch):
    input_dir, other_input_dir, work_dir = (
        str(tmp_path / name) for name in ("data", "other", "work")
    )
    for folder in (input_dir, other_input_dir):
        documents(spark, [(n, "text") for n in range(10)]).write.parquet(
            f"{folder}/documents.parquet"
        )
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.where(condition)

        return stage

    even_id_filter = "doc_id % 2 = 0"
    failing_filter = "assert_true(doc_id < 8, 'stopped') IS NULL"
    large_id_filter = "doc_id > 4"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage(even_id_filter)),
            ("second", make_filter_stage(failing_filter)),
        ],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, work_dir)
    corpus_pipeline.STAGES[1] = ("second", make_filter_stage(large_id_filter))
    for _ in range(2):
        assert_same_rows(
            corpus_pipeline.run(spark, input_dir, work_dir), [(6, "text"), (8, "text")]
        )
    assert stage_calls == [even_id_filter, failing_filter, large_id_filter]

    manifest = json.loads((tmp_path / "work" / "first.json").read_text())
    assert (
        manifest["rows"]
        == spark.read.parquet(f"{work_dir}/{manifest['table']}").count()
        == 5
    )
    with pytest.raises(ValueError, match="stages of other data"):
        corpus_pipeline.run(spark, other_input_dir, work_dir)
