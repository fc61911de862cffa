import hashlib
from shutil import copytree

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from ledgerwake.llm.corpus import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from tests.llm.texts import (
    make_edge_case_documents,
    collect_by_doc_id,
    documents,
    make_prose,
)

BENCHMARK_ITEM = make_prose(1, 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus that exercises every stage. The insult is synthetic test data."""
    footer = "\n".join(make_prose(seed, 6) for seed in (20, 21, 22))
    texts = [
        f"You stupid idiot. {make_prose(10, 60)}\n{footer}",
        f"{make_prose(11, 60)}\n{footer}",
        f"{make_prose(12, 60)}\n{footer}",
        footer,
        make_prose(13, 2000),
        make_prose(13, 2001),
        f"{make_prose(14, 40)} {BENCHMARK_ITEM} {make_prose(15, 40)}",
        None,
    ]
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "test", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    documents(spark, [BENCHMARK_ITEM], "item_id").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path), texts


def test_tokenized_output_reflects_every_stage(spark, folder, encode_plainly):
    path, texts = folder
    expected_texts = {1: texts[1], 2: make_prose(12, 60), 4: texts[4], 7: ""}

    rows = sorted(corpus_pipeline.run(spark, path).collect())

    assert [(row.doc_id, row.token_ids, row.decoded_sha256) for row in rows] == [
        (doc_id, encode_plainly(text), hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    path = folder[0]
    work_dir = str(tmp_path / "stages")
    output_dir = str(tmp_path / "tokens")
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("text", raise_error("stopped").cast("string"))

    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_stages(
            spark, path, work_dir, [*stages[:2], (stages[2][0], failing_stage)]
        )
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.run_stages(
            spark, copytree(path, f"{tmp_path}/other"), work_dir, stages
        )

    completed_stages = [(name, failing_stage) for name, _ in stages[:2]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, *stages[2:]])
    corpus_pipeline.main([path, output_dir, "--work-dir", work_dir])

    assert collect_by_doc_id(spark.read.parquet(output_dir), "doc_id") == [1, 2, 4, 7]


def test_stage_is_complete_only_with_success_marker(spark, folder, tmp_path):
    stages = [("copy", lambda spark, docs, sf_dir: docs)]
    partial_file = tmp_path / "copy" / "stopped" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a corrupt file left by an interrupted write.
    partial_file.write_text("cut off")

    for _ in range(2):
        assert (
            corpus_pipeline.run_stages(spark, folder[0], str(tmp_path), stages).count()
            == 8
        )

    (success_marker,) = tmp_path.glob("copy/*/_SUCCESS")
    assert (
        spark.read.parquet(str(success_marker.parent)).count() == 8
        and partial_file.exists()
    )


def test_line_dedup_updates_n_chars(spark, folder):
    path, _ = folder
    docs_df = spark.read.parquet(f"{path}/documents.parquet")
    rows = corpus_pipeline.deduplicate_lines(spark, docs_df, path).collect()
    assert len(rows) == 7 and all(
        row.n_chars == (row.text and len(row.text)) for row in rows
    )


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("toxicity", 14),
        ("line_dedup", 13),
        ("simhash_near_dedup", 9),
        ("decontamination", 12),
        ("byte_bpe", 14),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(
    spark, folder, tmp_path, name, rows_left
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_edge_case_documents(spark, tmp_path)

    result_df = stage(spark, docs_df, folder[0])

    assert len(result_df.collect()) == rows_left
    assert name == "byte_bpe" or result_df.dtypes == list(DOCUMENT_COLUMNS.items())
    assert stage(spark, docs_df.filter("doc_id < -99"), folder[0]).collect() == []
