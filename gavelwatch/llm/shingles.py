"""TF-IDF weights for word shingles, with document frequencies computed over the whole corpus.

There are about as many distinct shingles as words, so their frequencies are too expensive to broadcast or
to join back row by row. Instead, each block of texts packs its distinct shingle hashes and their counts into
request arrays, range-partitioned by hash into buckets. A bucket responds only with the shingles that occur
in two or more texts. All other shingles, which are the majority, default to a frequency of one.

With millions of blocks, those arrays would shrink to single entries, and the bucket of a common shingle would
receive a request from every block. Each task therefore sends to at most FAN_OUT others. A hash range that is
then too large for one task is split across relays, each of which pre-aggregates the counts of a subset of
blocks and forwards the combined requests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.llm.frames import materialize_large
from gavelwatch.llm.words import (
    Words,
    list_array,
    list_offsets,
    iter_numbered_blocks,
    lengths_to_offsets,
    to_python_strings,
)
from gavelwatch.operators.skew import task_count
from gavelwatch.sources.scratch import release

# Bytes of text per block and per shingle bucket. A task holds one block or one bucket in memory.
BLOCK_BYTES = 4 * 2**20

# Keeps request arrays at about 80 shingles. Relays are needed above 32 GB of text, and a second tier above 256 TB.
FAN_OUT = 8192

# Words are the lower-cased runs of letters, marks and digits.
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"

# Odd 64-bit multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_REQUEST_SCHEMA = "bucket BIGINT, block BIGINT, hashes ARRAY<BIGINT>, texts ARRAY<INT>"
_RELAYED_REQUEST_SCHEMA = (
    "bucket BIGINT, block BIGINT, hashes ARRAY<BIGINT>, texts ARRAY<BIGINT>"
)
_RESPONSE_SCHEMA = "block BIGINT, hashes ARRAY<BIGINT>, frequencies ARRAY<BIGINT>"


@dataclass(frozen=True)
class Shingles:
    """Each text's distinct shingle hashes and their term frequencies, flattened into arrays with per-text offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Hash the shingles of each text.

        A text with fewer than ``width`` words yields a single padded shingle. A text with no words yields none.
        """
        words = Words.of(texts).split(_normalize_words)
        word_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                to_python_strings(words.distinct.cast(pa.binary())),
            ),
            np.uint64,
        )
        word_offsets = list_offsets(words.codes)
        word_counts = np.diff(word_offsets)
        padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
        padded_hashes = np.insert(
            word_hashes[words.codes.flatten().to_numpy()],
            np.repeat(word_offsets[1:], padding),
            0,
        )

        window_hashes = np.zeros(max(len(padded_hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            window_hashes = mix64(
                window_hashes + padded_hashes[shift : shift + len(window_hashes)]
            )
        window_hashes = window_hashes.view(np.int64)
        spans = pairwise(lengths_to_offsets(word_counts + padding))
        hashes_per_text = [
            np.sort(window_hashes[start : max(start, stop - width + 1)])
            for start, stop in spans
        ]
        hashes = np.concatenate(hashes_per_text)
        offsets = lengths_to_offsets(np.array([len(arr) for arr in hashes_per_text]))

        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts[:-1]],
            np.diff(run_starts),
            np.searchsorted(run_starts, offsets),
        )

    def frequencies(self, responses: pa.Table) -> np.ndarray:
        """Return each shingle's document frequency, given the ``count_shared_shingles`` rows for this block."""
        return _look_up_frequencies(self.hashes, responses)

    def weights(self, frequencies: np.ndarray, n_texts: int) -> np.ndarray:
        """Return sublinear TF times a normalised IDF, which ranges from 1 (in every text) to about 2 (in one text).

        Without normalisation, an edit would outweigh the text shared by a large cluster of near-duplicates,
        and the effect would grow with the corpus size.
        """
        return (1 + np.log(self.counts)) * (
            1 + np.log((1 + n_texts) / frequencies) / np.log(1 + n_texts)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    product = values * _HASH_MULTIPLIER
    return product ^ (product >> np.uint64(29))


def deduplicate_texts(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Materialize one row per distinct ``text``, with its ``block``, a unique ``text_id``, ``size`` and ``digest``."""

    def assign_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_id, block in iter_numbered_blocks(batches, block_bytes):
            ids = np.arange(first_id, first_id + block.num_rows)
            yield pa.record_batch(
                {
                    "block": np.full_like(ids, first_id),
                    "text_id": ids,
                    "text": block["text"],
                }
            )

    with_ids = (
        texts.select("text")
        .distinct()
        .mapInArrow(assign_ids, "block BIGINT, text_id BIGINT, text STRING")
    )
    return materialize_large(
        with_ids.selectExpr(
            "*", "octet_length(text) AS size", "unhex(sha2(text, 256)) AS digest"
        )
    )


def count_shared_shingles(
    texts: DataFrame,
    width: int,
    bucket_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Materialize ``(block, hashes, frequencies)`` rows for the shingles that occur in more than one text.

    ``texts`` is the output of ``deduplicate_texts``. ``bucket_bytes`` and ``fan_out`` only limit task size;
    they never affect the frequencies.
    """
    required_tasks = math.ceil(
        (texts.agg(F.sum("size")).first()[0] or 0) / bucket_bytes
    )
    buckets = min(max(4 * task_count(texts.sparkSession), required_tasks), fan_out)
    requests = texts.select("block", "text").mapInArrow(
        partial(_emit_frequency_requests, width, buckets), _REQUEST_SCHEMA
    )
    return _resolve(requests, buckets, required_tasks, fan_out)


def _resolve(
    questions: DataFrame, buckets: int, needed: int, fan_out: int
) -> DataFrame:
    """Materialize the responses to frequency requests that are partitioned into ``buckets`` hash ranges.

    Adds relay tiers recursively until there are at least as many buckets as the ``needed`` number of tasks.
    """
    relays_per_bucket = math.ceil(needed / buckets)
    if relays_per_bucket <= 1:
        return materialize_large(
            questions.groupBy("bucket").applyInArrow(
                _resolve_requests, _RESPONSE_SCHEMA
            )
        )
    next_buckets = buckets * min(relays_per_bucket, fan_out)

    def forward_requests(asked: pa.Table) -> pa.Table:
        hashes, counts, _ = _sum_by_hash(asked)
        return pa.table(
            _build_requests(asked["relay"][0].as_py(), hashes, counts, next_buckets)
        )

    def route_responses(asked: pa.Table, relay_responses: pa.Table) -> pa.Table:
        return _build_responses(
            asked,
            _look_up_frequencies(
                pc.list_flatten(asked["hashes"]).to_numpy(), relay_responses
            ),
        )

    routed = materialize_large(
        questions.withColumn(
            "relay",
            F.col("bucket") * relays_per_bucket
            + F.pmod(F.xxhash64("block"), relays_per_bucket),
        )
    )
    relay_responses = _resolve(
        routed.groupBy("relay").applyInArrow(forward_requests, _RELAYED_REQUEST_SCHEMA),
        next_buckets,
        needed,
        fan_out,
    )
    requests_by_relay = routed.select("relay", "block", "hashes").groupBy("relay")
    responses = materialize_large(
        requests_by_relay.cogroup(relay_responses.groupBy("block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )
    )
    release(routed, relay_responses)
    return responses


def _normalize_words(words: pa.Array) -> pa.ListArray:
    parts = pc.split_pattern_regex(pc.utf8_lower(words), _WORD_SEPARATOR_PATTERN)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return list_array(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
        parts.values.filter(is_word),
    )


def _emit_frequency_requests(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for block_id in np.unique(block_ids):
            shingles = Shingles.of(batch["text"].filter(block_ids == block_id), width)
            hashes, counts = np.unique(shingles.hashes, return_counts=True)
            yield _build_requests(block_id, hashes, counts.astype(np.int32), buckets)


def _build_requests(
    block: int, hashes: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Range-partition sorted hashes and their counts into one request row per non-empty bucket."""
    bucket_ids, starts = np.unique(
        (hashes >> 2) // (2**62 // buckets), return_index=True
    )
    offsets = np.append(starts, len(hashes))
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "block": np.full_like(bucket_ids, block),
            "hashes": list_array(offsets, hashes),
            "texts": list_array(offsets, counts),
        }
    )


def _sum_by_hash(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct requested hashes, their summed counts, and each requested hash's index into both."""
    hashes, inverse = np.unique(
        pc.list_flatten(asked["hashes"]).to_numpy(), return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse, pc.list_flatten(asked["texts"]).to_numpy()).astype(
            np.int64
        ),
        inverse,
    )


def _resolve_requests(asked: pa.Table) -> pa.Table:
    _, counts, inverse = _sum_by_hash(asked)
    return _build_responses(asked, counts[inverse])


def _build_responses(asked: pa.Table, frequencies: np.ndarray) -> pa.Table:
    """Filter each request to its hashes with a frequency above one, given the frequency of every requested hash."""
    hash_lists = asked["hashes"].combine_chunks()
    is_shared = frequencies > 1
    offsets = lengths_to_offsets(is_shared)[list_offsets(hash_lists)]
    shared_columns = [
        list_array(offsets, values[is_shared])
        for values in (hash_lists.flatten().to_numpy(), frequencies)
    ]
    return pa.table(
        [asked["block"], *shared_columns], ["block", "hashes", "frequencies"]
    ).filter(np.diff(offsets) > 0)


def _look_up_frequencies(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    indices = pc.index_in(hashes, pc.list_flatten(responses["hashes"]))
    return (
        pc.list_flatten(responses["frequencies"]).take(indices).fill_null(1).to_numpy()
    )
