"""Token totals by source, language and tokenizer version, updated incrementally from batches of changes.

All totals are additive, so a batch never requires a corpus scan: an insert adds its counts, a delete
subtracts them, and a revision does both. Each batch is aggregated first, merged into only the affected
stored totals, and committed atomically with its batch id, which makes redelivery idempotent.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.vocabularies import Vocabulary
from gavelwatch.llm.words import iter_text_blocks
from gavelwatch.operators.skew import filter_by_changed_keys
from gavelwatch.sources.frames import create_small_dataframe
from gavelwatch.sources.scratch import release
from gavelwatch.sources.store import TableLayout, get_output_store

# Change types and their signs. A revision is two rows: the document's pre-image and post-image.
INSERT = "insert"
DELETE = "delete"
REVISED_FROM = "revised_from"
REVISED_TO = "revised_to"
CHANGE_SIGNS = {INSERT: 1, DELETE: -1, REVISED_FROM: -1, REVISED_TO: 1}

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
TOTAL_COLUMNS = ("documents", "tokens", "bytes")

_COUNTS_SCHEMA = "change STRING, source STRING, lang STRING, tokenizer_version STRING, n_tokens BIGINT, n_bytes BIGINT"
# Compact the store after this many batches to bound the number of deltas a commit has to read.
CONSOLIDATE_EVERY = 20

_ROLLUP_SCHEMA = ", ".join(
    [
        *(f"{name} STRING" for name in GROUP_COLUMNS),
        *(f"{name} BIGINT" for name in TOTAL_COLUMNS),
    ]
)


def count_tokens(changes: DataFrame, tokenizers: Mapping[str, Vocabulary]) -> DataFrame:
    """Compute ``n_tokens`` and ``n_bytes`` for each ``(change, source, lang, text)`` row, one row per tokenizer version.

    A null or empty text counts as a document with zero tokens, and texts are never truncated.
    Duplicate rows are all counted, other columns are ignored, and empty input gives empty output.
    """
    sanitized = changes.select("change", "source", "lang", sanitize_text())
    return sanitized.mapInArrow(
        partial(_count_batch_tokens, dict(tokenizers)), _COUNTS_SCHEMA
    )


def aggregate_deltas(counts: DataFrame) -> DataFrame:
    """Aggregate a batch of counted changes into the net delta of each group's totals.

    A null source, language or version forms its own group, and null counts are treated as 0. Rows with
    a null change type contribute nothing; an unknown change type raises an error.
    """
    sign = F.when(F.isnull("change"), 0)
    for change_type, value in CHANGE_SIGNS.items():
        sign = sign.when(F.col("change") == change_type, value)
    sign = sign.otherwise(
        F.raise_error(F.concat(F.lit("Unknown kind of change: "), "change"))
    )
    measures = (F.lit(1), F.zeroifnull("n_tokens"), F.zeroifnull("n_bytes"))
    return counts.groupBy(*GROUP_COLUMNS).agg(
        *(
            F.sum(sign * measure).alias(name)
            for name, measure in zip(TOTAL_COLUMNS, measures)
        )
    )


class TokenRollupStore:
    """Stores the ``token_counts`` rollup and its committed batch ids under an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        layouts = {
            "totals": TableLayout(["group_key"]),
            "batches": TableLayout(["batch_id"]),
        }
        self._store = get_output_store(spark, output_dir, "token_counts", layouts)

    def commit(self, counts: DataFrame, batch_id: str | int) -> bool:
        """Merge a batch of ``count_tokens`` rows into the totals. Return False and skip it if already committed.

        The totals and the batch id are committed atomically, so the call is safe to retry after any
        failure, including from ``foreachBatch``. Batches may arrive out of order: a delete that arrives
        before its insert leaves negative totals until the insert is applied.
        """
        store = self._store
        is_first_commit = not self._store.exists()
        batch_id_df = create_small_dataframe(
            store.spark, [[str(batch_id)]], "batch_id STRING"
        )
        if (
            not is_first_commit
            and not store.read(
                "batches", filter_by_changed_keys(batch_id_df, ["batch_id"])
            ).isEmpty()
        ):
            return False

        # Serialize the three group columns into a single key so that matching is null-safe.
        deltas = materialize_large(
            aggregate_deltas(counts).withColumn(
                "group_key", F.to_json(F.array(*GROUP_COLUMNS))
            )
        )
        combined = deltas
        if not is_first_commit:
            combined = deltas.unionByName(
                store.read("totals", filter_by_changed_keys(deltas, ["group_key"]))
            )
        totals = combined.groupBy("group_key", *GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        )
        with store.publish(full=is_first_commit) as version:
            version.write("totals", totals)
            version.write("batches", batch_id_df)
        release(deltas)
        if version.number % CONSOLIDATE_EVERY == 0:
            store.consolidate()
        return True

    def totals(self) -> DataFrame:
        """Return the current totals, omitting groups whose documents have all been deleted."""
        if not self._store.exists():
            return create_small_dataframe(self._store.spark, [], _ROLLUP_SCHEMA)
        is_nonzero = " OR ".join(f"{name} != 0" for name in TOTAL_COLUMNS)
        return (
            self._store.read("totals")
            .filter(is_nonzero)
            .select(*GROUP_COLUMNS, *TOTAL_COLUMNS)
        )


def _count_batch_tokens(
    tokenizers: Mapping[str, Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoders = {
        version: vocabulary.encoder() for version, vocabulary in tokenizers.items()
    }
    for block in iter_text_blocks(batches):
        for version, encode in encoders.items():
            yield (
                block.drop_columns("text")
                .append_column("tokenizer_version", pa.repeat(version, block.num_rows))
                .append_column(
                    "n_tokens", encode(block["text"]).value_lengths().cast(pa.int64())
                )
                .append_column(
                    "n_bytes", pc.binary_length(block["text"]).cast(pa.int64())
                )
            )
