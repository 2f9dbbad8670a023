"""Tests for shingle document frequencies against a brute-force count, with and without relay tiers."""

from collections import Counter

import pyarrow as pa
import pytest

from gavelwatch.llm import shingles
from gavelwatch.llm.frames import sanitize_text
from gavelwatch.llm.shingles import Shingles, deduplicate_texts, count_shared_shingles
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

SHINGLE_WIDTH = 5


@pytest.fixture(scope="module")
def texts(spark):
    """Build about 300 blocks, with one passage in nearly every block and many others in only two texts."""
    synthetic_texts = [
        f"{generate_text(0, 12)}\n{generate_text(1 + i // 2, 12)}\n{generate_text(1000 + i, 12)}"
        for i in range(300)
    ]
    rows = [*make_edge_case_rows(), *enumerate(synthetic_texts)]
    return deduplicate_texts(
        documents(spark, rows).select(sanitize_text()), block_bytes=200
    )


def bytes_per_bucket(texts_df, n_buckets):
    return texts_df.selectExpr("sum(size)").first()[0] // n_buckets + 1


def brute_force_shared_shingles(texts_df):
    text_hashes = [
        (row.block, Shingles.of(pa.array([row.text]), SHINGLE_WIDTH).hashes.tolist())
        for row in texts_df.collect()
    ]
    counts = Counter(shingle for _, hashes in text_hashes for shingle in hashes)
    return sorted(
        {
            (block, shingle, counts[shingle])
            for block, hashes in text_hashes
            for shingle in hashes
            if counts[shingle] > 1
        }
    )


@pytest.mark.parametrize(
    "fan_out", [64, 8, 4], ids=["no relays", "one tier", "two tiers"]
)
def test_returns_each_shared_shingle_frequency_once_per_block(texts, fan_out):
    frequencies_df = count_shared_shingles(
        texts, SHINGLE_WIDTH, bytes_per_bucket(texts, 64), fan_out
    )
    actual = frequencies_df.selectExpr(
        "block", "inline(arrays_zip(hashes, frequencies))"
    ).collect()
    assert sorted(actual) == brute_force_shared_shingles(texts)


def test_relays_limit_fan_in_of_hot_shingle_bucket(texts, monkeypatch):
    original_resolve = shingles._resolve
    max_fan_ins = []

    def resolve_spy(requests_df, *sizes):
        max_fan_ins.append(
            requests_df.groupBy("bucket").count().selectExpr("max(count)").first()[0]
        )
        return original_resolve(requests_df, *sizes)

    monkeypatch.setattr(shingles, "_resolve", resolve_spy)
    count_shared_shingles(
        texts, SHINGLE_WIDTH, bytes_per_bucket(texts, 256), fan_out=16
    )
    assert max_fan_ins[0] >= 300 and max_fan_ins[1:] == [16]
