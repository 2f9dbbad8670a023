"""Test cross-entropy difference scoring against in-memory reference n-gram models."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gavelwatch.llm import jobs
from gavelwatch.llm.lm_scoring import N_FOLDS, cross_entropy_difference
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows
from tests.support import auc


def extract_ngrams(ids, order):
    padded = [None] * (order - 1) + ids + [None]
    return [tuple(padded[i : i + order]) for i in range(len(ids) + 1)]


def fit_witten_bell(sequences, order, vocab_size):
    """Fit a Witten-Bell n-gram model and return a function mapping token IDs to their mean loss in bits."""
    next_token_counts = defaultdict(Counter)
    for ngram in (ngram for ids in sequences for ngram in extract_ngrams(ids, order)):
        for start in range(order):
            next_token_counts[ngram[start:-1]][ngram[-1]] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}

    def probability(ngram):
        if not ngram:
            return 1 / vocab_size
        counts = next_token_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        return (
            (counts[ngram[-1]] + len(counts) * backoff_prob)
            / (totals[ngram[:-1]] + len(counts))
            if counts
            else backoff_prob
        )

    return lambda ids: -sum(
        math.log2(probability(ngram)) for ngram in extract_ngrams(ids, order)
    ) / (len(ids) + 1)


@pytest.mark.parametrize(("order", "target"), [(1, "none"), (2, "de"), (3, "ru")])
def test_scores_match_reference_models(
    spark, as_if_huge, byte_vocabulary, byte_ids, order, target
):
    rows = [
        (
            doc_id,
            byte_ids(text),
            lang == target,
            zlib.crc32((text or "").encode()) % N_FOLDS,
        )
        for doc_id, text, lang, _ in make_edge_case_rows()
    ]
    training_sets = [
        [ids for _, ids, is_target, doc_fold in rows if is_target and doc_fold != fold]
        for fold in range(N_FOLDS)
    ]
    models = [
        fit_witten_bell(sequences, order, byte_vocabulary.size + 1)
        for sequences in [*training_sets, [row[1] for row in rows]]
    ]
    expected = to_sorted_tuples(
        (doc_id, len(ids) + 1, models[fold](ids), models[-1](ids))
        for doc_id, ids, _, fold in rows
    )

    docs_df = documents(spark, make_edge_case_rows()).withColumn(
        "is_target", F.col("lang") == target
    )
    actual = to_sorted_tuples(
        cross_entropy_difference(
            docs_df, byte_vocabulary, order, block_bytes=2000
        ).collect()
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for row, (*_, target_loss, background_loss) in zip(actual, expected, strict=True):
        assert row[2:5] == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss), abs=1e-5
        )


def test_low_quality_documents_score_worse_than_held_out_high_quality(
    spark, small_dir, byte_vocabulary
):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    labelled_df = docs_df.join(labels_df, "doc_id", "left").selectExpr(
        "*", "quality = 1 AND doc_id % 2 = 0 AS is_target"
    )
    scores = (
        cross_entropy_difference(labelled_df, byte_vocabulary)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = scores[scores.doc_id % 2 == 1]
    high_quality = scores[scores.quality == 1]
    assert auc(held_out.score, 1 - held_out.quality) >= 0.9
    assert auc(high_quality.score, high_quality.is_target) == pytest.approx(
        0.5, abs=0.1
    ), "being in the target is no advantage"


def test_job_scores_every_document(spark, tiny_dir):
    scores = jobs.score_documents(spark, tiny_dir).toPandas()
    assert sorted(scores.doc_id) == list(range(200)) and scores.score.notna().all()


def test_empty_input_and_invalid_ngram_order(spark, byte_vocabulary):
    docs_df = documents(spark, []).withColumn("is_target", F.lit(True))
    assert cross_entropy_difference(docs_df, byte_vocabulary).collect() == []
    with pytest.raises(ValueError, match="1 to 4"):
        cross_entropy_difference(docs_df, byte_vocabulary, order=5)
