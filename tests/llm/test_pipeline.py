"""Check that each pipeline stage removes only the records injected for it into a synthetic corpus."""

from random import Random

import pytest

import corpus_pipeline
from tenderline.llm.queries import PIECE_MODEL_FILE, vocabulary_path
from tenderline.llm.sentence_pieces import PieceModel, decode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RANDOM = Random(0)
CLEAN_TEXTS = [generate_text(RANDOM, n_words) for n_words in [*[150] * 30, 30_000]]
ITEM = generate_text(RANDOM, 30)
FOOTER = generate_text(RANDOM, 60)
TEXTS = {
    **dict(enumerate(CLEAN_TEXTS)),
    0: f"{CLEAN_TEXTS[0]}\n{FOOTER}",
    1: f"{CLEAN_TEXTS[1]}\n{FOOTER}",
    **dict(
        enumerate([generate_text(RANDOM, 150).upper(), *EDGE_CASE_TEXTS], start=100)
    ),
    200: CLEAN_TEXTS[2],
    201: f"{CLEAN_TEXTS[2]}\n{generate_text(RANDOM, 49)}",
    300: f"{CLEAN_TEXTS[3]} and one more",
    400: f"{generate_text(RANDOM, 100)} {ITEM.replace(' ', ' changed ', 2)} {generate_text(RANDOM, 100)}",
    None: generate_text(RANDOM, 150),
}
REMOVED_IDS_BY_STAGE = {
    "quality_rules": set(range(100, 101 + len(EDGE_CASE_TEXTS))),
    "line_dedup": {200, 201},
    "near_dedup": {300},
    "decontamination": {400},
}


def write_tables(spark, table_dir, rows: list[tuple]) -> str:
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    langs = [None if doc_id == 5 else "en" for doc_id in ids]
    docs = documents(spark, texts, doc_id=ids, lang=langs, source=[None] * len(rows))
    docs_with_length = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    with_conflicting_columns(docs_with_length).write.parquet(
        f"{table_dir}/documents.parquet"
    )
    benchmark = documents(spark, [ITEM]).selectExpr("doc_id AS item_id", "text")
    benchmark.write.parquet(f"{table_dir}/benchmark.parquet")
    return str(table_dir)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    input_dir = write_tables(
        spark, tmp_path_factory.mktemp("tables"), [*TEXTS.items(), (4, CLEAN_TEXTS[4])]
    )
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    return input_dir, output_dir, corpus_pipeline.run(spark, input_dir, output_dir)


def test_each_stage_drops_only_expected_rows_and_preserves_schema(spark, finished):
    input_dir, output_dir, _ = finished
    input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        output_df = spark.read.parquet(f"{output_dir}/{stage_name}")
        assert output_df.dtypes == input_df.dtypes
        dropped_df = input_df.select("doc_id").subtract(output_df.select("doc_id"))
        assert {doc_id for (doc_id,) in dropped_df.collect()} == REMOVED_IDS_BY_STAGE[
            stage_name
        ]
        assert output_df.where("n_chars != length(text)").isEmpty()
        input_df = output_df


def test_output_decodes_to_each_clean_text_once(spark, finished):
    decoded = decode(
        finished[2], PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))
    ).collect()
    assert len(decoded) == len(CLEAN_TEXTS) + 1
    assert dict(decoded) == dict(enumerate(CLEAN_TEXTS)) | {
        0: TEXTS[0],
        None: TEXTS[None],
    }


def test_rerun_skips_completed_stages(spark, finished, monkeypatch):
    input_dir, output_dir, result_df = finished
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, input_dir, output_dir).inputFiles()
        == result_df.inputFiles()
    )


def test_rejects_output_dir_created_from_different_input(spark, finished, tmp_path):
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [(1, CLEAN_TEXTS[1])]), finished[1]
        )


def test_missing_vocabulary_fails_before_any_stage_runs(
    spark, finished, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, finished[0], str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
