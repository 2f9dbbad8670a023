"""Test the Merkle manifest against in-memory reference trees."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from gavelwatch.llm import jobs
from gavelwatch.llm.merkle_manifest import (
    ExternalPriorityQueue,
    build_manifest,
    compare_manifests,
    compute_root_from_proof,
    verify_documents,
)
from tests.llm.corpus import documents, to_sorted_tuples, make_edge_case_rows

FIELDS = ("doc_id", "text", "lang", "source")

MANIFEST_SCHEMA = """doc_id BIGINT, source STRING, leaf STRING, subroot STRING, root STRING,
    proof ARRAY<STRUCT<before: ARRAY<STRING>, after: ARRAY<STRING>>>"""


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encode_length_prefixed(row):
    return "".join(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def leaf(row):
    return digest(encode_length_prefixed(row))


def reference_merkle_tree(nodes, fan_out):
    """Return the root hash and each leaf's inclusion proof (its sibling hashes at every level)."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions), strict=True
        ):
            proof.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out):
    def sort_key(row):
        return (
            row[3] is not None,
            (row[3] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf(row),
        )

    source_groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    subtrees = [
        reference_merkle_tree(list(map(leaf, members)), fan_out)
        for members in source_groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[0], row[3], leaf(row), subroot, root, proof + subroot_proof)
        for members, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(members, proofs, strict=True)
    ]


def make_rows_per_source(row_counts):
    return [
        (7 * n, f"Text {n}", "en", source)
        for source, count in row_counts.items()
        for n in range(count)
    ]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (
            make_edge_case_rows()
            + make_rows_per_source({"hot": 257, "": 16, "\U00010000": 17, "￿": 1})
            + [(5, "copy", None, "hot")] * 90,
            16,
        ),
        (make_rows_per_source({f"s{size}": size for size in range(1, 11)}), 3),
        (make_rows_per_source({"only": 1}), 16),
        (make_rows_per_source({None: 20}), 16),
        (make_rows_per_source({"a": 1, "b": 1}), 16),
    ],
    ids=["awkward", "deep", "one leaf", "one source", "lone leaves"],
)
def test_manifest_matches_in_memory_reference(spark, as_if_huge, rows, fan_out):
    manifest_df = build_manifest(documents(spark, rows), FIELDS, fan_out=fan_out)
    actual = manifest_df.withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    ).collect()
    entries = [(*row[:5], list(map(tuple, row.proof))) for row in actual]
    assert to_sorted_tuples(entries) == to_sorted_tuples(
        reference_manifest(rows, fan_out)
    )
    assert all(row.folded == row.root for row in actual)


def test_empty_input_returns_empty_manifest(spark):
    manifest_df = build_manifest(documents(spark, []), FIELDS, carry=["key"])
    assert manifest_df.columns == [
        "doc_id",
        "source",
        "key",
        "leaf",
        "subroot",
        "root",
        "proof",
    ]
    assert manifest_df.collect() == []


def test_modified_rows_and_forged_entries_fail_verification(spark):
    rows = make_rows_per_source({"a": 20}) + [(1, None, None, "b")]
    manifest_df = build_manifest(documents(spark, rows), FIELDS)
    # Both modifications are synthetic; the manifest is forged to include the first one's leaf hash.
    modified_rows = [(0, "text 0", "en", "a"), (1, "", None, "b")]
    forged_df = manifest_df.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 0, leaf(modified_rows[0])).otherwise(F.col("leaf")),
    )
    actual = verify_documents(
        documents(spark, rows[1:-1] + modified_rows),
        forged_df,
        manifest_df.first().root,
        FIELDS,
    ).collect()
    assert sorted(actual) == sorted((row[0], row[0] > 1) for row in rows)


def test_forged_leaf_embedded_in_document_fails_verification(spark):
    # Simulated attack: a genuine row contains the forged row's hash and is presented as its parent node.
    forged_row = (99, "never in the dataset", "en", "a")
    genuine_row = (1, f"see {leaf(forged_row)} there", "en", "a")
    entries = reference_manifest([genuine_row, (2, "Text", "en", "a")], 16)
    *_, subroot, root, proof = entries[0]
    prefix, suffix = encode_length_prefixed(genuine_row).split(leaf(forged_row))
    entries.append(
        (99, "a", leaf(forged_row), subroot, root, [([prefix], [suffix]), *proof])
    )
    manifest_df = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    assert (
        manifest_df.filter(
            compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
        ).count()
        == 3
    )
    result_df = verify_documents(
        documents(spark, [genuine_row, forged_row]), manifest_df, root, FIELDS
    )
    assert sorted(result_df.collect()) == [(1, True), (99, False)]


@pytest.mark.parametrize("case", ["edited", "unchanged", "emptied"])
def test_manifest_diff_matches_row_level_diff(spark, as_if_huge, case):
    before = (
        make_rows_per_source({"hot": 40, "same": 20, None: 3, "gone": 2})
        + [(None, None, None, None)] * 3
    )
    added = [(0, "revised", "en", "hot"), (7, "Text 1", "en", "moved"), before[5]]
    after = {
        "edited": before[2:63] + before[-1:] + added,
        "unchanged": before[::-1],
        "emptied": [],
    }[case]
    changes = Counter(after)
    changes.subtract(before)
    manifests = (
        spark.createDataFrame(rows and reference_manifest(rows, 16), MANIFEST_SCHEMA)
        for rows in (before, after)
    )
    expected = [
        (row[0], row[3], leaf(row), change) for row, change in changes.items() if change
    ]
    assert to_sorted_tuples(
        compare_manifests(*manifests).collect()
    ) == to_sorted_tuples(expected)


def test_jobs_verify_and_diff_dataset_against_saved_manifest(spark, tmp_path):
    def write_dataset(name, rows):
        docs_df = documents(spark, rows).withColumn("n_chars", F.length("text"))
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        return str(tmp_path / name)

    rows = make_rows_per_source({"a": 3})
    manifest_path = str(tmp_path / "manifest")
    jobs.build_manifest(spark, write_dataset("first", rows)).write.parquet(
        manifest_path
    )
    updated_dir = write_dataset("later", [rows[0], (7, "revised", "en", "a")])
    root = spark.read.parquet(manifest_path).first().root
    assert sorted(
        jobs.verify_documents(spark, updated_dir, manifest_path, root).collect()
    ) == [(0, True), (7, False)]
    changes_df = jobs.find_changed_documents(spark, updated_dir, manifest_path).select(
        "doc_id", "change"
    )
    assert sorted(changes_df.collect()) == [(7, -1), (7, 1), (14, -1)]


@pytest.mark.parametrize(
    ("reverse", "expected"),
    [(False, [(1, 1), (3, 2), (5, 1)]), (True, [(5, 1), (3, 2), (1, 1)])],
)
def test_priority_queue_drains_in_step_order(spark, reverse, expected):
    queue = ExternalPriorityQueue(reverse=reverse)
    for steps in ("3, 1", "5, 3"):
        queue.push(
            spark.sql(f"SELECT explode(array({steps})) AS step, 0 AS tree, 0 AS index")
        )
    assert [(step, messages.count()) for step, messages in queue.drain()] == expected
