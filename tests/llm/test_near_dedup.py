"""Tests for weighted MinHash estimates and near-duplicate clustering against brute-force references."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from gavelwatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gavelwatch.llm.weighted_minhash import WeightedMinHashSampler
from tests.llm.corpus import (
    documents,
    replace_random_words,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import settings


def make_near_duplicate_rows():
    """Build rows with near-duplicates above and below the similarity threshold.

    Also includes a transitive chain, shared boilerplate, and a skewed cluster holding a third of all rows.
    """
    texts = [
        replace_random_words(generate_text(seed, 300), f"{seed} {n}", n)
        for seed in range(1000, 1005)
        for n in range(10)
    ]
    texts.append(generate_text(2000, 300))
    for step in range(25):
        texts.append(replace_random_words(texts[-1], step, 4))
    texts += [
        generate_text(3000, 80) + "\n" + generate_text(3001 + i, 60) for i in range(15)
    ]
    texts += [generate_text(4000, 200)] * 50 + [
        replace_random_words(generate_text(4000, 200), i, 1) for i in range(20)
    ]
    texts += [
        "Few words",
        "few, WORDS!",
        "few words more",
        "?!",
        "spam " * 40,
        "spam " * 50,
        "spam " * 6,
    ]
    return [*make_edge_case_rows(), *((5000 - i, text) for i, text in enumerate(texts))]


def weighted_jaccard(left, right):
    overlap = sum(
        min(weight, right.get(element, 0)) for element, weight in left.items()
    )
    return overlap and overlap / (sum(left.values()) + sum(right.values()) - overlap)


def brute_force_near_dedup(rows):
    counts = {}
    for text in {row[1] or "" for row in rows}:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freqs = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 2 - math.log(doc_freq, 1 + len(counts))
        for shingle, doc_freq in doc_freqs.items()
    }
    vectors = {
        text: {s: (1 + math.log(n)) * idf[s] for s, n in counts[text].items()}
        for text in counts
    }

    clusters = {text: {text} for text in vectors}
    for left, right in combinations(sorted(vectors, key=len), 2):
        if weighted_jaccard(vectors[left], vectors[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    for doc_id, text, *_ in rows:
        members = [row[0] for row in rows if (row[1] or "") in clusters[text or ""]]
        yield doc_id, min(
            (member for member in members if member is not None), default=None
        ), len(members)


@pytest.fixture(scope="module")
def expected():
    return to_sorted_tuples(brute_force_near_dedup(make_near_duplicate_rows()))


@pytest.mark.parametrize(("size", "spread"), [(3, 1.0), (200, 0.2), (3000, 0.6)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=250, rows=4)
    hashes = rng.integers(-(2**63), 2**63 - 1, size)
    weights = rng.uniform(1, 12, size)
    perturbed = weights * rng.lognormal(0, spread, size)
    collision_rate = (
        sampler.samples(hashes, weights)
        == sampler.samples(hashes[::-1], perturbed[::-1])
    ).mean()
    assert collision_rate == pytest.approx(
        np.minimum(weights, perturbed).sum() / np.maximum(weights, perturbed).sum(),
        abs=0.05,
    )


def test_clusters_match_brute_force(spark, expected):
    assert len({size for _, _, size in expected}) > 5
    assert (
        to_sorted_tuples(
            cluster_near_duplicates(
                documents(spark, make_near_duplicate_rows())
            ).collect()
        )
        == expected
    )


def test_tiling_salting_and_batching_preserve_clusters(spark, as_if_huge, expected):
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.gavelwatch.minTaskRows": "40",
        },
    ):
        actual = cluster_near_duplicates(
            documents(spark, make_near_duplicate_rows(), 5),
            SimilarityConfig(tile_shingles=1000),
        ).collect()
    assert to_sorted_tuples(actual) == expected


def test_dedup_keeps_one_unmodified_row_per_cluster(spark, expected):
    docs = documents(spark, make_near_duplicate_rows())
    deduplicated = drop_near_duplicates(docs).collect()
    assert set(deduplicated) <= set(docs.collect())
    assert len(deduplicated) == round(sum(1 / size for _, _, size in expected))
    assert {row.doc_id for row in deduplicated} == {
        class_id for _, class_id, _ in expected
    }


def test_skewed_duplicates_form_one_cluster_and_shared_boilerplate_does_not(spark):
    near_duplicates = [
        replace_random_words(generate_text(0, 150), i, 1) for i in range(300)
    ]
    boilerplate_texts = [
        generate_text(1, 100) + "\n" + generate_text(2 + i, 20) for i in range(600)
    ]
    actual = cluster_near_duplicates(
        documents(spark, list(enumerate(near_duplicates + boilerplate_texts)))
    ).collect()
    assert [row.class_id for row in sorted(actual)] == [0] * 300 + list(range(300, 900))


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        cluster_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )
