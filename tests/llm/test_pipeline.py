"""Test the pipeline end to end on a corpus that exercises every stage."""

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    pack_token_ids,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("is_empty", [False, True], ids=["planted", "empty"])
def test_each_stage_removes_expected_content(spark, tmp_path, is_empty):
    footer = generate_text(50, 12)
    passage = generate_text(51, 60)
    documents = [
        (1, f"{generate_text(1, 90)}\n{footer}"),
        (1, f"{generate_text(1, 90)}\n{footer}"),
        (2, f"{generate_text(2, 90)}\n{footer}"),
        (3, generate_text(3, 200)),
        (
            4,
            generate_text(3, 200).upper().replace("É", "é").replace("Ñ", "ñ")
            + " again",
        ),
        (5, f"{generate_text(5, 60)}({passage})"),
        (6, f"{generate_text(6, 60)}[{passage}]"),
        (7, "too short"),
        (8, None),
        (None, generate_text(9, 3000)),
    ]
    expected_docs = [
        documents[0],
        (2, generate_text(2, 90)),
        documents[3],
        (5, f"{generate_text(5, 60)}()"),
        (6, f"{generate_text(6, 60)}[]"),
    ]
    expected_docs.append(documents[-1])
    docs_df = with_conflicting_columns(
        table(spark, [] if is_empty else documents)
    ).selectExpr("*", "length(text) AS n_chars")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    chunks = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == ([0] * 4 if is_empty else [8, 7, 6, 6])
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    expected = (
        []
        if is_empty
        else [(doc_id, text, len(text), "extra") for doc_id, text in expected_docs]
    )
    assert_same_rows(
        collect_rows(stage_dfs[-1].select("doc_id", "text", "n_chars", "kept")),
        expected,
    )
    assert {chunk.doc_id for chunk in chunks} == {row[0] for row in expected}
    for doc_id, text, *_ in expected:
        assert b"".join(
            chunk.ids for chunk in chunks if chunk.doc_id == doc_id
        ) == pack_token_ids([*reference_token_ids(text), 2])


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup", "suffix_array_dedup"])
def test_dedup_stages_preserve_null_empty_and_long_texts(spark, name):
    passthrough_docs = [
        (1, None),
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "one"),
        (4, generate_text(4, 30_000)),
    ]
    duplicate = (5, generate_text(5, 80))
    docs_df = with_conflicting_columns(
        table(spark, [*passthrough_docs, duplicate, duplicate])
    ).selectExpr("*", "length(text) AS n_chars")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    expected_docs = (
        passthrough_docs
        if name == "suffix_array_dedup"
        else [*passthrough_docs, duplicate]
    )
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "text", "n_chars", "kept", "blank")),
        [
            (doc_id, text, None if text is None else len(text), "extra", None)
            for doc_id, text in expected_docs
        ],
    )


def test_packing_stage_handles_edge_cases(spark):
    chunks_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(table(spark, make_edge_case_documents())), ""
    )
    ids_with_eos = [
        (doc_id, [*reference_token_ids(text), 2])
        for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows(
        collect_rows(chunks_df.select("doc_id", "start", "ids")),
        [
            (doc_id, start, pack_token_ids(ids[start : start + 4096]))
            for doc_id, ids in ids_with_eos
            for start in range(0, len(ids), 4096)
        ],
    )


def test_resume_skips_completed_stages(spark, tmp_path, monkeypatch):
    def fail_stage(spark, docs_df, sf_dir):
        raise RuntimeError("crashed")

    def drop_first_char(spark, docs_df, sf_dir):
        return docs_df.selectExpr("doc_id", "substring(text, 2) AS text")

    table(spark, [(1, "abc")]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first_char), ("second", fail_stage)]
    )
    with pytest.raises(RuntimeError, match="crashed"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", fail_stage), ("second", drop_first_char)]
    )
    assert collect_rows(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", resume=True)
    ) == [(1, "c")]


def test_resume_recovers_from_failed_write(spark, tmp_path, monkeypatch):
    def run_pipeline(text_expr, **options):
        stage = "only", lambda spark, docs_df, sf_dir: docs_df.selectExpr(
            "doc_id", f"string({text_expr}) AS text"
        )
        monkeypatch.setattr(corpus_pipeline, "STAGES", [stage])
        return collect_rows(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out", **options)
        )

    table(spark, [(1, "abc")]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="crashed"):
        run_pipeline("raise_error('crashed')")
    assert run_pipeline("upper(text)", resume=True) == [(1, "ABC")]
    with pytest.raises(FileExistsError, match="already exists"):
        run_pipeline("text")
