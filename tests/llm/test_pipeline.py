"""Tests that each pipeline stage removes the documents it targets and clean documents reach the packed output."""

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, edge_case_rows, random_text
from weekcast.sources.tables import create_small_dataframe, get_table_path
from weekcast.sources.workspace import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = random_text(1000, 20)


def write_inputs(spark, data_dir, rows: list[tuple]) -> None:
    docs_df = create_small_dataframe(
        spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )
    docs_df.write.parquet(get_table_path(data_dir, "documents"))
    create_small_dataframe(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(get_table_path(data_dir, "benchmark"))


def test_each_stage_removes_its_target_document(spark, tmp_path):
    footer = random_text(2000, 40)
    texts = {
        doc_id: f"{random_text(doc_id, 100)}\n{footer}" for doc_id in range(12)
    } | {
        20: "12345",
        21: footer,
        # A near-duplicate of document 3 only after that document's footer is removed.
        22: apply_random_edits(random_text(3, 100), 1, 1),
        23: f"{random_text(23, 50)} {BENCHMARK_TEXT.upper()}",
    }
    write_inputs(
        spark,
        tmp_path,
        [(doc_id, text, "en", f"site{doc_id}") for doc_id, text in texts.items()],
    )
    docs_df = input_df = spark.read.parquet(get_table_path(tmp_path, "documents"))
    remaining_ids = set(texts)
    for (name, stage), target_id in zip(
        corpus_pipeline.STAGES[:-1], (20, 21, 22, 23), strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        remaining_ids.remove(target_id)
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    assert all(
        (row.text, row.n_chars) == (random_text(row.doc_id, 100), len(row.text))
        for row in docs_df.collect()
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.packing(spark, docs_df, str(tmp_path)).collect()
    } == set(range(12))


def test_pipeline_keeps_one_copy_of_heavily_duplicated_article(spark, tmp_path):
    article = "\n".join(random_text(seed, 40) for seed in range(5))
    texts = [article] * 12 + [f"{article}\nremark {index}" for index in range(12)]
    write_inputs(
        spark,
        tmp_path,
        [(doc_id, text, "en", f"site{doc_id}") for doc_id, text in enumerate(texts)],
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == {0}


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, edge_case_rows())
    packed_doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path))
        .filter("piece = 0")
        .collect()
    ]
    assert sorted(packed_doc_ids, key=str) == sorted(
        [-7, 2**62, 9003, 9004, 9004, 9005, None], key=str
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
