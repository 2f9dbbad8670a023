"""Exact deduplication: counting quotient filters find candidates, and a byte comparison confirms them.

Two texts are duplicates if they are identical after removing all ASCII whitespace. Each partition counts
its fingerprints in quotient filters, one per shard of the fingerprint space, and the filters are then
merged by shard. A duplicated text takes two slots per partition regardless of its number of copies. Only
rows whose fingerprint occurs more than once are compared byte by byte; the rest are guaranteed unique.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.quotient_filter import QuotientFilter
from gavelwatch.operators.skew import salted_join, task_count
from gavelwatch.sources.scratch import release

# Approximate upper bound on the number of fingerprints in a merged filter.
SHARD_ROWS = 2_000_000

# Each partition starts a new set of filters after this many Arrow batches to bound memory usage.
_BATCHES_PER_FILTER = 256


def exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest id (nulls
    last). Null text is treated as empty, so it matches any whitespace-only text. Fully identical rows
    are ordinary duplicates, and exactly one row per group is ``kept``. Texts are compared in full
    regardless of length, other columns are ignored, and empty input gives empty output. ``text_sha256``
    is the digest of the text with whitespace removed. Lowering ``fingerprint_bits`` produces more
    candidates but does not change the result.
    """
    docs = docs.select("doc_id", "text")
    digests, candidates = _find_duplicate_candidates(docs, fingerprint_bits)
    unique_rows = digests.join(candidates, "row_key", "left_anti").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest"
    )
    grouped_rows = _group_by_content(
        _with_routing_key(docs).join(candidates, "row_key", "left_semi")
    ).selectExpr(
        "row.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "unhex(sha2(content, 256)) AS digest",
    )
    return unique_rows.unionByName(grouped_rows).selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Return the rows that ``exact_duplicates`` marks as ``kept``, with all columns unchanged."""
    digests, candidates = _find_duplicate_candidates(docs, fingerprint_bits)
    release(digests)
    deduped = _group_by_content(
        _with_routing_key(docs).join(candidates, "row_key", "left_semi")
    ).filter("kept")
    return (
        _with_routing_key(docs)
        .join(candidates, "row_key", "left_anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def _normalize_content(text_col: str) -> Column:
    return F.regexp_replace(sanitize_text(text_col), r"[\x20\x09-\x0D]+", "").cast(
        "binary"
    )


def _with_routing_key(docs: DataFrame) -> DataFrame:
    """Add a join key that distributes duplicates evenly. Collisions are harmless, as the key only routes rows."""
    return docs.select(
        F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row")
    )


def _find_duplicate_candidates(
    docs: DataFrame, fingerprint_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of every row, and the keys of the rows whose fingerprint occurs more than once."""
    digest = F.unhex(F.sha2(_normalize_content("row.text"), 256))
    digests = materialize_large(
        _with_routing_key(docs).select("row_key", "row.doc_id", digest.alias("digest"))
    )
    fingerprints = digests.select(
        "row_key",
        F.shiftleft(F.xxhash64("digest"), 64 - fingerprint_bits).alias("print"),
    )
    n_shards = max(
        task_count(docs.sparkSession), math.ceil(digests.count() / SHARD_ROWS)
    )
    repeated = materialize_large(
        fingerprints.select(
            F.pmod(F.xxhash64("print"), n_shards).alias("shard"), "print"
        )
        .mapInArrow(_build_filters, "shard BIGINT, filter BINARY")
        .groupBy("shard")
        .applyInArrow(_find_repeated_fingerprints, "print BIGINT")
    )
    candidates = materialize_large(
        salted_join(fingerprints, repeated, ["print"], "left_semi")
        .select("row_key")
        .distinct()
    )
    release(repeated)
    return digests, candidates


def _build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_FILTER):
        table = pa.Table.from_batches(batch_group).sort_by("shard")
        shards, starts = np.unique(table["shard"].to_numpy(), return_index=True)
        by_shard = np.split(table["print"].to_numpy().view(np.uint64), starts[1:])
        yield pa.record_batch(
            {
                "shard": shards,
                "filter": [QuotientFilter.of(hashes).to_bytes() for hashes in by_shard],
            }
        )


def _find_repeated_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    merged: list[QuotientFilter] = []
    for batch in batches:
        merged = [
            QuotientFilter.merge(
                [*merged, *map(QuotientFilter.from_bytes, batch["filter"].to_pylist())]
            )
        ]
    fingerprints, counts = merged[0].items()
    yield pa.record_batch({"print": fingerprints[counts > 1].view(np.int64)})


def _group_by_content(candidates: DataFrame) -> DataFrame:
    """Group rows by their full normalized content, and add ``keep_id``, ``group_size`` and ``kept``."""
    # The serial number is only a tiebreaker for rows that are identical in every column.
    sort_key = F.struct(
        (-F.length(sanitize_text("row.text"))).alias("shortness"),
        F.isnull("row.doc_id").alias("lacks_id"),
        F.col("row.doc_id").alias("doc_id"),
        F.xxhash64(F.to_json("row")).alias("other_columns"),
        F.monotonically_increasing_id().alias("serial"),
    )
    rows = materialize_large(
        candidates.select(
            "row",
            _normalize_content("row.text").alias("content"),
            sort_key.alias("precedence"),
        )
    )
    groups = materialize_large(
        rows.groupBy("content").agg(
            F.min("precedence").alias("first"), F.count("*").alias("group_size")
        )
    )
    return salted_join(rows, groups, ["content"], "inner").selectExpr(
        "row",
        "content",
        "first.doc_id AS keep_id",
        "group_size",
        "precedence.serial = first.serial AS kept",
    )
