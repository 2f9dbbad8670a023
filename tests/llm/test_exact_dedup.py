"""Test quotient filters against a Counter, and exact deduplication against a brute-force reference."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelwatch.llm import jobs
from gavelwatch.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gavelwatch.llm.jobs_sql import EXACT_DUPLICATES_SQL
from gavelwatch.llm.quotient_filter import QuotientFilter
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, run_sql

# Values near either end of the uint64 range collide in the first and last home slots.
FINGERPRINTS = st.lists(
    st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1) | st.integers(0, 2**64 - 1),
    max_size=200,
)

ROWS = [
    *make_edge_case_rows(),
    *[
        (300, "ab c"),
        (301, "a b\tc\n"),
        (302, "\ra\vb\fc"),
        (None, "a  b c"),
        (303, "a bc"),
        (304, "ABC"),
    ],
    *((1000 + i, "the same again") for i in range(150)),
]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text))
    for content, members in groups.items():
        members.sort(
            key=lambda member: (
                -len(member[1] or ""),
                member[0] is None,
                member[0] or 0,
            )
        )
        for rank, (doc_id, _) in enumerate(members):
            yield doc_id, members[0][0], len(members), rank == 0, hashlib.sha256(
                content.encode()
            ).hexdigest()


@settings(deadline=None, derandomize=True, database=None)
@given(parts=st.lists(FINGERPRINTS, min_size=1, max_size=4))
def test_filters_of_any_size_serialize_and_merge_losslessly(parts):
    serialized = (
        QuotientFilter.of(np.array(part, np.uint64)).to_bytes() for part in parts
    )
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).items()
    assert list(zip(fingerprints.tolist(), counts.tolist(), strict=True)) == sorted(
        Counter(sum(parts, [])).items()
    )


def test_filter_stores_repeated_fingerprint_compactly():
    assert len(QuotientFilter.of(np.full(10**6, 77, np.uint64)).to_bytes()) < 32


@pytest.mark.parametrize("bits", [64, 3])
def test_duplicate_groups_match_brute_force_despite_fingerprint_collisions(
    spark, as_if_huge, bits
):
    assert to_sorted_tuples(
        exact_duplicates(documents(spark, ROWS), bits).collect()
    ) == to_sorted_tuples(brute_force_exact_dedup(ROWS))


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs_df = documents(spark, ROWS)
    deduped_rows = drop_exact_duplicates(docs_df).collect()
    assert (
        set(deduped_rows) <= set(docs_df.collect())
        and deduped_rows[0].__fields__[4:] == CONFLICTING_COLUMN_NAMES
    )
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        row[0] for row in brute_force_exact_dedup(ROWS) if row[3]
    )


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        jobs.find_exact_duplicates(spark, small_dir),
        run_sql(small_dir, EXACT_DUPLICATES_SQL),
    )
