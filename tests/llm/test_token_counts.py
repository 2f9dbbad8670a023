"""Tests that incremental token totals match a full recount, even with replayed, failed or out-of-order batches."""

from collections import defaultdict

import numpy as np
import pytest

from gavelwatch import cli
from gavelwatch.llm import jobs
from gavelwatch.llm.token_counts import TokenRollupStore, count_tokens
from gavelwatch.sources.files import SharedPath
from gavelwatch.sources.frames import create_small_dataframe, union_all
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    write_documents,
)

COUNTS_SCHEMA = "change STRING, source STRING, lang STRING, tokenizer_version STRING, n_tokens BIGINT, n_bytes BIGINT"


def make_token_counts_df(spark, *changes):
    return create_small_dataframe(
        spark,
        [
            (change_type, "web", "en", "v1", n_tokens, None)
            for change_type, n_tokens in changes
        ],
        COUNTS_SCHEMA,
    )


def totals(store):
    return to_sorted_tuples(store.totals().collect())


def test_totals_match_full_recount_after_each_batch(
    spark, tmp_path, monkeypatch, request
):
    monkeypatch.setattr("gavelwatch.llm.token_counts.CONSOLIDATE_EVERY", 2)
    tokenizers = {
        name: request.getfixturevalue(f"{name}_vocabulary") for name in ("byte", "word")
    }
    rows = make_edge_case_rows()
    revised = [
        (doc_id, f"{text} and more", "fr", source)
        for doc_id, text, _, source in rows[-6:]
    ]

    def recompute_totals(snapshot):
        sums = defaultdict(int)
        for version in tokenizers:
            for _, text, lang, source in snapshot:
                ids = request.getfixturevalue(f"{version}_ids")(text)
                sums[source, lang, version] += np.array(
                    [1, len(ids), len((text or "").encode())]
                )
        return to_sorted_tuples(
            (*group_key, *metrics.tolist()) for group_key, metrics in sums.items()
        )

    history = [
        ({"insert": rows}, rows),
        (
            {"delete": rows[:8], "revised_from": rows[-6:], "revised_to": revised},
            rows[8:-6] + revised,
        ),
        ({"delete": revised, "insert": rows[:2]}, rows[:2] + rows[8:-6]),
    ]
    for batch_id, (changes, snapshot) in enumerate(history):
        batch_df = union_all(
            documents(spark, changes[change_type], 1).selectExpr(
                "*", f"'{change_type}' AS change"
            )
            for change_type in changes
        )
        store = TokenRollupStore(spark, str(tmp_path))
        assert store.commit(count_tokens(batch_df, tokenizers), batch_id)
        assert totals(store) == recompute_totals(snapshot)


def test_commits_are_idempotent_order_independent_and_atomic(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise ConnectionError("stopped for the test")

    store = TokenRollupStore(spark, str(tmp_path))
    inserts_df = make_token_counts_df(
        spark, ("insert", 10), ("insert", 10), ("insert", None), (None, 99)
    )
    assert store.commit(make_token_counts_df(spark, ("delete", 10)), "second")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SharedPath, "write_at_once", fail_write)
        store.commit(inserts_df, "first")
    assert totals(store) == [("web", "en", "v1", -1, -10, 0)]
    assert [
        store.commit(inserts_df, batch_id) for batch_id in ("first", "first", "second")
    ] == [True, False, False]
    assert totals(store) == [("web", "en", "v1", 2, 10, 0)]


def test_accepts_empty_batch_and_rejects_unknown_change_type(spark, byte_vocabulary):
    store = TokenRollupStore(spark)
    assert totals(store) == []
    empty_df = documents(spark, []).selectExpr("*", "'insert' AS change")
    assert (
        store.commit(count_tokens(empty_df, {"byte": byte_vocabulary}), 0)
        and totals(store) == []
    )
    with pytest.raises(Exception, match="Unknown kind of change: upsert"):
        store.commit(make_token_counts_df(spark, ("upsert", 1)), 1)


def test_cli_rerun_on_same_directory_is_idempotent(spark, tmp_path, capsys):
    data_dir = write_documents(tmp_path, [(1, "one two", "en", "web")])
    for _ in range(2):
        cli.main(
            ["update_token_totals", data_dir, "--output-dir", str(tmp_path / "out")],
            [jobs],
        )
        assert "|web|en|word_bpe_49k.json|1|2|7|" in capsys.readouterr().out.replace(
            " ", ""
        )
