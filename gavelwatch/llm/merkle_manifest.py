"""Merkle manifests: a root digest that commits to a whole dataset, plus a short inclusion proof for each document.

Each source has a tree over its documents, and a top tree combines the sources' subroots. Digests are lower-case
hexadecimal SHA-256, and a parent is the hash of up to FAN_OUT concatenated child digests.

The trees are evaluated by time-forward processing (Chiang et al., 1995). A node's label ``(step, tree, index)``
sorts after those of its children, and its parent's label is computed arithmetically, so no node lookups are needed.
Each node sends its digest to its parent through a priority queue on shared storage, where the subroots of small sources
stay queued until the top tree is processed. A second pass in reverse label order sends each child its parent's proof
with the child's siblings prepended. Texts are hashed before any shuffle, and no group has more than FAN_OUT rows.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavelwatch.llm.frames import materialize_large
from gavelwatch.operators.skew import lookup_join
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import scratch_scope

FAN_OUT = 16

# Columns hashed into each leaf, in order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Per-source tree ids start at 0, so this id cannot collide with them.
_TOP_TREE_ID = -1

_LABEL_COLUMNS = ("step", "tree", "index")
_PROOF_SCHEMA = "ARRAY<STRUCT<before: ARRAY<STRING>, after: ARRAY<STRING>>>"


class ExternalPriorityQueue:
    """An external-memory priority queue of messages, each a row keyed by the label of its destination node.

    Each push writes a run, sorted by label, to shared storage. Only the steps present in each run are tracked in
    memory. Nodes in the same step never message each other, so all messages for a step are dequeued together.
    """

    def __init__(self, *, reverse: bool = False):
        self._first = max if reverse else min
        self._runs: dict[int, list[DataFrame]] = {}

    def push(self, messages: DataFrame) -> DataFrame:
        """Enqueue messages and return the materialized run."""
        run = materialize_large(messages.sortWithinPartitions(*_LABEL_COLUMNS))
        for (step,) in run.select("step").distinct().collect():
            self._runs.setdefault(step, []).append(run)
        return run

    def drain(self) -> Iterator[tuple[int, DataFrame]]:
        """Dequeue and yield ``(step, messages)`` in priority order, including messages pushed during iteration."""
        while self._runs:
            step = self._first(self._runs)
            yield step, union_all(
                run.filter(F.col("step") == step) for run in self._runs.pop(step)
            )


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 digest of a row. Each field is encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    carry: Sequence[str] = (),
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Build the Merkle manifest, returning ``(doc_id, source, *carry, leaf, subroot, root, proof)`` for every row.

    ``proof`` lists the siblings ``before`` and ``after`` the path at each level, from leaf to root. Within a source,
    leaves are sorted by ``doc_id`` and then digest. Sources are sorted by their UTF-8 bytes. Both sorts are ascending
    with nulls first. A source's only leaf is also its subroot, and a single subroot is also the root. The last group
    in a level is hashed even if it has only one node.

    Null and empty fields hash differently, texts are never truncated, and duplicate rows become adjacent leaves.
    Columns not named in ``fields`` or ``carry`` are ignored. Empty input gives empty output.
    """
    record = F.struct("doc_id", "source", *carry).alias("record")
    digests = docs.select(
        "source", "doc_id", record, leaf_digest(fields).alias("digest")
    )
    with scratch_scope() as keep:
        leaves = _with_group_index(
            materialize_large(digests), "source", ["doc_id", "digest"]
        )
        sources = leaves.filter("index = 0").selectExpr(
            "source", "width AS leaves", "true AS everything"
        )
        sources = materialize_large(
            _with_group_index(materialize_large(sources), "everything", ["source"])
        )
        source_count, max_leaf_count = sources.selectExpr(
            "count(*)", "max(leaves)"
        ).first()
        if not source_count:
            return _to_manifest_entries(_with_root_columns(digests.limit(0)))
        tree_ids = sources.selectExpr("struct(source) AS key", "index AS tree")
        leaves = lookup_join(
            leaves.selectExpr("*", "struct(source) AS key", "0 AS step"),
            tree_ids,
            ["key"],
            "inner",
        )
        root, inner_nodes = _build_tree_levels(
            leaves, source_count, max_leaf_count, fan_out
        )
        return _to_manifest_entries(_propagate_proofs(root, inner_nodes, keep))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf and its inclusion proof."""

    def hash_parent(digest: Column, siblings: Column) -> Column:
        return F.sha2(
            F.concat(
                F.array_join(siblings["before"], ""),
                digest,
                F.array_join(siblings["after"], ""),
            ),
            256,
        )

    return F.aggregate(proof, leaf, hash_parent)


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Return ``(doc_id, verified)`` for every row: whether the manifest proves its inclusion under a trusted ``root``.

    The manifest itself need not be trusted. Modified, added or moved rows fail, and duplicates get the same result.
    """
    is_valid_proof = _has_only_digests(F.col("proof")) & (
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == root
    )
    verified_leaves = manifest.filter(is_valid_proof).selectExpr(
        "leaf", "true AS is_proven"
    )
    leaves = materialize_large(docs.select("doc_id", leaf_digest(fields).alias("leaf")))
    return lookup_join(
        leaves, materialize_large(verified_leaves.distinct()), ["leaf"]
    ).selectExpr("doc_id", "is_proven IS TRUE AS verified")


def compare_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(doc_id, source, leaf, change)`` for each row whose count differs between the two manifests.

    ``change`` is the count in ``after`` minus the count in ``before``, so a modified or moved document gives -1 for
    its old leaf and 1 for its new one. Sources with the same subroot in both are skipped without comparing their
    leaves. Comparisons are null-safe, other columns are ignored, and either manifest may be empty.
    """
    entries = union_all(
        manifest.selectExpr(
            "doc_id",
            "source",
            "leaf",
            "struct(source, subroot) AS tree",
            f"{sign}L AS change",
        )
        for manifest, sign in ((before, -1), (after, 1))
    )
    trees = entries.groupBy("tree").agg(
        (F.min("change") == F.max("change")).alias("is_one_sided")
    )
    candidates = lookup_join(
        entries,
        materialize_large(trees.filter("is_one_sided").select("tree")),
        ["tree"],
        "inner",
    )
    return (
        candidates.groupBy("doc_id", "source", "leaf")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _has_only_digests(proof: Column) -> Column:
    """Check that every sibling in the proof is a SHA-256 hex digest.

    Otherwise, crafted siblings could reconstruct a genuine row whose text contains a forged leaf digest, making that
    row appear to be the forged leaf's parent.
    """
    siblings = F.flatten(
        F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    )
    return F.forall(siblings, lambda sibling: sibling.rlike(r"\A[0-9a-f]{64}\z"))


def _with_group_index(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``index`` within its group, and the group size as ``width``.

    The input must be materialized. Rows are range-partitioned evenly, so a large group is spread across partitions
    even if it contains duplicates. A row's index is its position among its group's rows in the same partition, plus
    the group's row count in earlier partitions.
    """
    sort_keys = [group_col, *order_cols, "serial"]
    partitioned_df = df.withColumn(
        "serial", F.monotonically_increasing_id()
    ).repartitionByRange(*sort_keys)
    segment_key = F.struct(F.spark_partition_id().alias("range"), group_col)
    position_cols = {"stretch": segment_key, "serial": F.monotonically_increasing_id()}
    sorted_df = materialize_large(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(position_cols)
    )
    group_window = Window.partitionBy(f"stretch.{group_col}")
    segments = sorted_df.groupBy("stretch").agg(
        F.min("serial").alias("first"), F.count("*").alias("rows")
    )
    offset = (
        F.sum("rows").over(group_window.orderBy("first"))
        - F.col("rows")
        - F.col("first")
    )
    offsets = segments.select(
        "stretch",
        offset.alias("shift"),
        F.sum("rows").over(group_window).alias("width"),
    )
    joined_df = lookup_join(sorted_df, materialize_large(offsets), ["stretch"], "inner")
    return joined_df.selectExpr(*df.columns, "serial + shift AS index", "width")


def _build_tree_levels(
    leaves: DataFrame, source_count: int, max_leaf_count: int, fan_out: int
) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Hash the trees bottom-up. Return the root and, keyed by step, the inner nodes with their ``children``."""
    top_step = _tree_height(max_leaf_count, fan_out) + 1
    root_step = top_step - 1 + _tree_height(source_count, fan_out)

    def to_parent_messages(nodes: DataFrame, *extra_cols: str) -> DataFrame:
        return nodes.selectExpr(
            f"if(width > 1 OR tree = {_TOP_TREE_ID}, step + 1, {top_step}) AS step",
            f"if(width > 1, tree, {_TOP_TREE_ID}) AS tree",
            f"if(width > 1, index, tree) DIV {fan_out} AS index",
            f"(if(width > 1, width, {source_count}) + {fan_out - 1}) DIV {fan_out} AS width",
            "struct(tree, index, step, digest, record) AS sender",
            *extra_cols,
        )

    queue, inner_nodes = ExternalPriorityQueue(), {}
    queue.push(to_parent_messages(leaves))
    null_record = F.lit(None).cast(leaves.schema["record"].dataType)
    for step, messages in queue.drain():
        if step > root_step:
            break
        nodes = messages.groupBy(*_LABEL_COLUMNS, "width").agg(
            F.sort_array(F.collect_list("sender")).alias("children")
        )
        hashed = nodes.withColumns(
            {
                "digest": F.sha2(F.array_join("children.digest", ""), 256),
                "record": null_record,
            }
        )
        inner_nodes[step] = queue.push(to_parent_messages(hashed, "children")).select(
            "sender.tree", "sender.index", "children"
        )
    return messages.select("sender.*"), inner_nodes


def _propagate_proofs(
    root: DataFrame,
    inner_nodes: dict[int, DataFrame],
    keep: Callable[[DataFrame], object],
) -> DataFrame:
    """Propagate proofs top-down and return one message per leaf.

    Each message also carries the leaf's record, so complete proofs are never shuffled.
    """
    queue = ExternalPriorityQueue(reverse=True)
    keep(queue.push(_with_root_columns(root)))
    for step, messages in queue.drain():
        if step == 0:
            break
        siblings_sql = "struct(slice(run, 1, slot) AS before, slice(run, slot + 2, size(run)) AS after)"
        child_messages = (
            messages.join(inner_nodes[step], ["tree", "index"])
            .selectExpr(
                "*", "children.digest AS run", "posexplode(children) AS (slot, child)"
            )
            .selectExpr(
                "child.*",
                f"if(tree = {_TOP_TREE_ID}, child.digest, subroot) AS subroot",
                "root",
                f"array_prepend(proof, {siblings_sql}) AS proof",
            )
        )
        keep(queue.push(child_messages))
    return messages


def _with_root_columns(node: DataFrame) -> DataFrame:
    return node.selectExpr(
        "*",
        "digest AS subroot",
        "digest AS root",
        f"CAST(array() AS {_PROOF_SCHEMA}) AS proof",
    )


def _to_manifest_entries(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr("record.*", "digest AS leaf", "subroot", "root", "proof")


def _tree_height(node_count: int, fan_out: int) -> int:
    """Return the number of hashing levels needed to reduce ``node_count`` nodes to one."""
    return (
        0 if node_count <= 1 else 1 + _tree_height(-(-node_count // fan_out), fan_out)
    )
