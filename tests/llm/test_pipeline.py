"""End-to-end pipeline tests on a corpus seeded with a test case for each stage."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from frostbay.llm.queries import PIECE_MODEL_FILE
from frostbay.llm.tables import SCHEMAS, tokenizer_file
from tests.comparing import data_files, rows_of
from tests.failures import stopped_at
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_df,
    sort_rows,
    generate_text,
)


def write_folder(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        make_df(spark, SCHEMAS[name], rows).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_removes_its_target_content_and_preserves_clean_documents(
    spark, tmp_path, out
):
    passage = generate_text("passage", 55)
    item = generate_text("item", 18)
    clean = {n: generate_text(n, 150) for n in [*range(40), None]}
    # Synthetic data: uppercase text represents low quality, and an invented word marks toxicity.
    low_quality = {100 + n: generate_text(-n, 150).upper() for n in range(1, 20)} | {
        150: None,
        151: "",
    }
    toxic = {200 + n: f"{generate_text(200 + n, 149)} grumblewort" for n in range(20)}
    duplicates = {300: clean[1], 301: replace_words(clean[2], 0, 1)}
    with_passage = {
        400: f"{generate_text(400, 99)}.{passage}.",
        401: f"{generate_text(401, 99)}!{passage}!",
    }
    contaminated = {500: f"{generate_text(500, 99)} {item} {generate_text(501, 20)}"}
    texts = [
        *(
            clean | low_quality | toxic | duplicates | with_passage | contaminated
        ).items(),
        (3, clean[3]),
    ]
    data_dir = write_folder(
        spark,
        tmp_path,
        documents=[(n, text, None, "web", None) for n, text in texts],
        labels=[
            (n, int(n not in low_quality), int(n in toxic)) for n in range(0, 300, 2)
        ],
        benchmark=[(1, item)],
    )

    with stopped_at(corpus_pipeline, "drop_contaminated", lambda *_: True):
        corpus_pipeline.run(spark, data_dir, out)
    checkpoint_files = data_files(out)
    encoded_df = corpus_pipeline.run(spark, data_dir, out)
    assert len(
        {path.parent for path in checkpoint_files}
    ) == 3 and checkpoint_files < data_files(out)

    without_passage = {n: text.replace(passage, "") for n, text in with_passage.items()}
    expected = [
        [*(clean | duplicates | with_passage | contaminated).items(), (3, clean[3])],
        (clean | with_passage | contaminated).items(),
        (clean | without_passage | contaminated).items(),
        (clean | without_passage).items(),
    ]
    for (name, _), expected_rows in zip(corpus_pipeline.STAGES, expected):
        stage_df = spark.read.parquet(f"{out}/{name}")
        assert stage_df.dtypes == make_df(spark, SCHEMAS["documents"], []).dtypes
        assert rows_of(stage_df, "doc_id", "text") == sort_rows(expected_rows)
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_MODEL_FILE))
    )
    assert rows_of(encoded_df, "doc_id", "ids", "is_lossless") == sort_rows(
        (n, reference_tokenizer.encode(text), True) for n, text in expected[-1]
    )


def test_stage_reruns_when_input_changes(spark, tmp_path, out, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    for n in (1, 2):
        rows = [(n, "some words", None, None, None)]
        data_dir = write_folder(
            spark, tmp_path / str(n), documents=rows, labels=[], benchmark=[]
        )
        assert rows_of(corpus_pipeline.run(spark, data_dir, out), "doc_id") == [(n,)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_conflicting_column_names_and_long_text(
    spark, tmp_path, name, stage
):
    rows = [
        (1, generate_text("long", 100_000)),
        (2, generate_text(2, 40)),
        (None, generate_text(3, 40)),
    ]
    docs_df = make_documents_df(spark, rows)
    data_dir = write_folder(
        spark, tmp_path, labels=[(2, 1, 0)], benchmark=[(1, generate_text("item", 9))]
    )
    result_df = stage(spark, docs_df, data_dir)
    if name == "sentencepiece":
        assert rows_of(result_df, "doc_id", "is_lossless") == [
            (None, True),
            (1, True),
            (2, True),
        ]
    else:
        assert result_df.columns == docs_df.columns
        assert rows_of(result_df, "*") == rows_of(docs_df, "*")


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    data_dir = write_folder(spark, tmp_path, documents=[], labels=[], benchmark=[])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
