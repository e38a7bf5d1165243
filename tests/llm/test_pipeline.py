"""Test that each corpus pipeline stage handles the dirty rows it targets and leaves clean rows unchanged."""

import numpy as np

import corpus_pipeline
from readloom.execution import stage
from tests.llm.corpus import SYLLABLES, edge_case_rows, create_corpus_df, generate_text

# Fake key used only for testing.
KEY = "3f9a0c71d2b84e65a7c90b1d4f82e36a"


def test_each_stage_processes_previous_stage_output(spark, library_tokenizer):
    clean_rows = [
        (n, generate_text(("clean", n), 120, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 8)
    ]
    passage = " ".join(clean_rows[0][1].split()[10:70])
    dirty_texts = {
        100: "12345 !!!",
        101: clean_rows[1][1],
        102: f"{generate_text(102, 70)} {passage}",
        103: f"{generate_text(103, 70)} token={KEY}",
    }
    rows = clean_rows + [
        (*row, None) for row in [*dirty_texts.items(), *edge_case_rows()]
    ]
    docs_df = create_corpus_df(spark, rows, "lang").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = stage(transform(spark, docs_df, ""))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
        assert all(stage_outputs[-1][doc_id] == text for doc_id, text, _ in clean_rows)
    assert [sorted(dirty_texts.keys() & texts.keys()) for texts in stage_outputs] == [
        [101, 102, 103],
        *[[102, 103]] * 3,
    ]
    assert (stage_outputs[1][102], stage_outputs[2][102]) == (
        dirty_texts[102],
        generate_text(102, 70),
    )
    assert (stage_outputs[2][103], stage_outputs[3][103]) == (
        dirty_texts[103],
        f"{generate_text(103, 70)} token=[REDACTED]",
    )

    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, "").orderBy("start").collect()
    )
    assert sum(piece.start == 0 for piece in pieces) == docs_df.count()
    for doc_id in (0, 102, 103):
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *library_tokenizer.encode(stage_outputs[3][doc_id]).ids,
            1,
        ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    create_corpus_df(spark, [], "lang").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
