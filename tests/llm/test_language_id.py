"""Test the segmentation lattice against exhaustive enumeration, and language predictions on held-out texts."""

import math
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from gavelwatch.llm import jobs, language_id
from gavelwatch.llm.language_id import (
    SegmentationLattice,
    PieceTrie,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from gavelwatch.llm.vocabularies import MULTILINGUAL_BYTE_BPE, load_vocabulary
from gavelwatch.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

LANGUAGES = ("de", "en", "ru")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(MULTILINGUAL_BYTE_BPE)


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (doc_id, generate_text(doc_id, 300, lang), lang)
        for doc_id in range(5)
        for lang in LANGUAGES
    ]
    return fit_language_model(
        documents(spark, [*rows, (7, "unlabelled", None), (8, None, "en")]), vocabulary
    )


def enumerate_segmentations(data, ranks):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in ranks:
            yield from (
                [ranks[data[:size]], *rest]
                for rest in enumerate_segmentations(data[size:], ranks)
            )


def test_lattice_likelihoods_and_expected_counts_match_enumeration(vocabulary):
    words = ["a", "there", "über", "слон", "nothing"]
    word_counts = np.array([3, 1, 2, 1, 5])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(vocabulary.size))
    log_likelihoods = []
    counts = np.zeros(vocabulary.size)
    for word, word_count in zip(words, word_counts, strict=True):
        paths = list(enumerate_segmentations(f" {word}".encode(), vocabulary.ranks))
        weights = [probabilities[path].prod() for path in paths]
        log_likelihoods.append(math.log(sum(weights)))
        for path, weight in zip(paths, weights, strict=True):
            np.add.at(counts, path, word_count * weight / sum(weights))

    lattice = SegmentationLattice(pa.array(words), PieceTrie.of(vocabulary.pieces))
    np.testing.assert_allclose(
        lattice.forward(np.log(probabilities))[lattice.lasts], log_likelihoods
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities), word_counts), counts
    )


def reference_likelihood(text, log_probabilities, ranks):
    total = 0
    for word in regex.findall(
        r"\p{L}[\p{L}\p{M}]*", unicodedata.normalize("NFC", text).lower()
    ):
        data, log_alphas = f" {word}".encode(), [np.zeros(log_probabilities.shape[1])]
        for end in range(1, len(data) + 1):
            starts = (
                start
                for start in range(max(0, end - 64), end)
                if data[start:end] in ranks
            )
            log_alphas.append(
                np.logaddexp.reduce(
                    [
                        log_alphas[i] + log_probabilities[ranks[data[i:end]]]
                        for i in starts
                    ]
                )
            )
        total += log_alphas[-1]
    return total


def test_scores_match_reference_forward_algorithm_for_any_word_length(
    spark, model, vocabulary
):
    long_word = regex.sub(r"\W", "", generate_text(9, 400, "de"))
    texts = [
        "x",
        "Café, 日本語 x2y",
        "er",
        generate_text(8, 50),
        long_word,
        f"short {'ab' * 40_000}",
    ]
    predictions = (
        documents(spark, list(enumerate(texts)))
        .select("doc_id", model.identify().alias("found"))
        .collect()
    )
    log_probabilities = np.column_stack(
        [model.log_probabilities, np.full(vocabulary.size, -math.log(vocabulary.size))]
    )
    assert len(long_word) > 1000
    for doc_id, (lang, score, gain) in predictions:
        *log_likelihoods, uniform_baseline = reference_likelihood(
            texts[doc_id], log_probabilities, vocabulary.ranks
        )
        num_bytes = sum(
            len(word.encode()) + 1 for word in regex.findall(r"\p{L}+", texts[doc_id])
        )
        log_joint = log_likelihoods + model.log_priors
        assert lang == LANGUAGES[log_joint.argmax()]
        assert score == pytest.approx(
            math.exp(log_joint.max() - np.logaddexp.reduce(log_joint))
        )
        assert gain == pytest.approx(
            log_likelihoods[log_joint.argmax()] / num_bytes
            - max(uniform_baseline / num_bytes, -math.log(27)),
            abs=1e-6,
        )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (3 * n + i, generate_text(50 + n, 8, lang), "xx")
        for n in range(20)
        for i, lang in enumerate(LANGUAGES)
    ]
    rows.append(
        (
            60,
            generate_text(1, 3000, "en") + "\n" + generate_text(1, 9000, "de").upper(),
            "en",
        )
    )
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == 61 and all(
        lang == LANGUAGES[doc_id % 3] and score > 0.9
        for doc_id, lang, score in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    expected = (
        (row[0], not any(map(str.isalpha, row[1] or "")))
        for row in make_edge_case_rows()
    )
    assert to_sorted_tuples(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_sorted_tuples(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )


def test_reloaded_model_gives_same_predictions(spark, model, vocabulary):
    reloaded = language_id.LanguageModel.from_frame(
        materialize(model.to_frame(spark)), vocabulary
    )
    before, after = (
        identify_languages(
            documents(spark, make_edge_case_rows()), lang_model
        ).collect()
        for lang_model in (model, reloaded)
    )
    assert to_sorted_tuples(before) == to_sorted_tuples(after)


def test_filter_returns_full_rows_for_requested_languages(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 30, "de")),
            (2, generate_text(2, 30, "en")),
            (3, "123"),
            (4, None),
        ],
    )
    assert (
        filter_by_language(docs_df, model, ["de"]).collect()
        == docs_df.where("doc_id = 1").collect()
    )
    assert sorted(
        row.doc_id for row in filter_by_language(docs_df, model).collect()
    ) == [1, 2]


def test_ties_resolve_alphabetically_and_are_filtered_out(spark, vocabulary):
    docs_df = documents(spark, [(1, "same", "nn"), (2, "same", "nb")])
    ambiguous_model = fit_language_model(docs_df, vocabulary, iterations=1)
    assert to_sorted_tuples(identify_languages(docs_df, ambiguous_model).collect()) == [
        (1, "nb", 0.5),
        (2, "nb", 0.5),
    ]
    assert filter_by_language(docs_df, ambiguous_model).isEmpty()


def test_empty_input_and_empty_model(spark, vocabulary):
    empty_model = fit_language_model(documents(spark, []), vocabulary)
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    assert to_sorted_tuples(
        identify_languages(documents(spark, [(1, "words")]), empty_model).collect()
    ) == [(1, "und", 0.0)]


def test_rejects_too_many_languages(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(documents(spark, make_edge_case_rows()), vocabulary)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(20)]
    rows = [
        (
            n,
            generate_text(n, 40, "ru" if is_held_out else "en"),
            "ru" if is_held_out else "en",
        )
        for n, is_held_out in enumerate(held_out)
    ]
    predictions = sorted(
        jobs.identify_languages(spark, write_documents(tmp_path, rows)).collect()
    )
    assert [row.held_out for row in predictions] == held_out and {
        row.lang_pred for row in predictions
    } == {"en"}


def test_held_out_accuracy_on_sample_data(spark, small_dir):
    labels_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        jobs.identify_languages(spark, small_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) > 300
        and (predictions.lang_pred == predictions.lang).mean() >= 0.99
    )
