"""Test that each pipeline stage removes exactly the documents it targets."""

import random
import string

import pytest

import corpus_pipeline
from gavelwatch.llm import jobs
from gavelwatch.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 400, lang), lang, "web")
    for doc_id, lang in enumerate(["en", "de", "ru"] * 3)
]


def test_each_stage_removes_only_targeted_rows(spark):
    no_language_rows = [(10, None, "en"), (11, "123 456 ---", "de")]
    exact_duplicates = [
        (20, CLEAN_ROWS[0][1].replace("\n", " "), None),
        (21, CLEAN_ROWS[1][1], "de"),
    ]
    near_duplicates = [
        (30, replace_random_words(CLEAN_ROWS[2][1], 0, 2), "ru"),
        (31, CLEAN_ROWS[3][1].upper(), "en"),
    ]
    docs_df = documents(
        spark, CLEAN_ROWS + no_language_rows + exact_duplicates + near_duplicates
    )
    input_rows = docs_df.collect()
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_id_limit in zip(filter_stages, (20, 30, 40), strict=True):
        docs_df = materialize(stage(spark, docs_df, ""))
        assert set(docs_df.collect()) == {
            row for row in input_rows if not 10 <= row.doc_id < removed_id_limit
        }
    assert {row.doc_id for row in pack(spark, docs_df, "").collect()} == set(range(9))


def test_language_filter_drops_unseen_scripts_and_gibberish_but_keeps_sample(
    spark, small_dir
):
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(40)
    )
    unknown_texts = [
        "오늘은 날씨가 맑고 바람이 붑니다",
        "الطقس جميل اليوم والسماء صافية",
        "วันนี้อากาศดีมาก",
        gibberish,
    ]
    sample_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )
    unknown_df = documents(
        spark, [(-i, text, "en") for i, text in enumerate(unknown_texts, start=1)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, sample_df.union(unknown_df.select(sample_df.columns)), small_dir
    )
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert min(ids) >= 0 and len(ids) >= 0.995 * sample_df.count()


def test_unlabelled_corpus_uses_saved_model_or_warns(spark, tmp_path):
    unlabelled_df = documents(spark, [row[:2] for row in CLEAN_ROWS] + [(9, "123")])
    with pytest.warns(UserWarning, match="No language labels"):
        assert (
            corpus_pipeline.keep_known_languages(
                spark, unlabelled_df, str(tmp_path)
            ).count()
            == 9
        )
    data_dir = write_documents(tmp_path, [row for row in CLEAN_ROWS if row[2] != "ru"])
    jobs.fit_languages(spark, data_dir).write.parquet(
        f"{data_dir}/language_model.parquet"
    )
    filtered_rows = corpus_pipeline.keep_known_languages(
        spark, unlabelled_df, data_dir
    ).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [0, 1, 3, 4, 6, 7]


def test_cli_writes_token_sequences(spark, tmp_path, monkeypatch, word_ids):
    monkeypatch.setattr(
        "sys.argv",
        [
            "",
            write_documents(tmp_path, CLEAN_ROWS * 2),
            str(tmp_path / "out"),
            "--tokens",
        ],
    )
    corpus_pipeline.main()
    tokens_by_doc = {
        doc_id: row.ids[start:stop]
        for row in spark.read.parquet(str(tmp_path / "out")).collect()
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], None], strict=True
        )
    }
    assert tokens_by_doc == {
        doc_id: [*word_ids(text), 1] for doc_id, text, *_ in CLEAN_ROWS
    }


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    packed_rows = corpus_pipeline.run(
        spark, write_documents(tmp_path, make_edge_case_rows())
    ).collect()
    doc_ids = [row.doc_id for row in packed_rows if row.piece == 0]
    assert {None, 200, *range(100, 112)} <= set(doc_ids) and not {0, 1, 2, 3, 5} & set(
        doc_ids
    )
    assert doc_ids.count(101) == 1 and doc_ids.count(100) == 2


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
