"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target model is trained on the target documents and a background model on all documents. Both use
the same n-gram order, Witten-Bell interpolation and fixed byte-level vocabulary, so neither has
out-of-vocabulary tokens. A document's score is its mean per-token loss under the target model minus
that under the background model. Lower scores mean greater similarity to the target.

A small target model overfits its training documents and would rank them above equally good ones. To avoid this, texts
are assigned to folds by content hash, and each is scored by a target model trained without its fold.

The models are DataFrames and are never broadcast. Each block of documents emits its distinct n-grams once.
These rows are aggregated into the model counts, then joined with the models to look up each block's losses.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavelwatch.functions.sql import double, to_columns
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.vocabularies import Vocabulary
from gavelwatch.llm.words import list_offsets, iter_numbered_blocks, segment_sums
from gavelwatch.operators.skew import salted_join
from gavelwatch.sources.scratch import scratch_scope

N_FOLDS = 3

# One target model per held-out fold, followed by the background model.
MODEL_NAMES = (*(f"target_{fold}" for fold in range(N_FOLDS)), "background")

# Bytes of text per block. A task holds one block's n-grams in memory.
BLOCK_BYTES = 8 * 2**20

_TOKENS_SCHEMA = (
    "doc_id BIGINT, is_target BOOLEAN, fold INT, block BIGINT, ids ARRAY<INT>"
)
_BLOCK_NGRAMS_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ("block", "gram", *MODEL_NAMES)
)
_SCORES_SCHEMA = "doc_id BIGINT, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE, is_target BOOLEAN"


def cross_entropy_difference(
    docs: DataFrame,
    vocabulary: Vocabulary,
    order: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each ``(doc_id, text, is_target)`` row by cross-entropy difference.

    Returns ``(doc_id, n_tokens, target_loss, background_loss, score, is_target)``.

    Losses are in bits per token and include an end-of-text token. A null or empty text has only that
    token, and texts are never truncated. A null ``is_target`` is treated as false. If the other folds
    have no target documents, the target model is uniform. Null ids pass through, and duplicate rows share
    a fold and are each counted and scored. Other columns are ignored, and empty input gives empty output.
    """
    # Encode each n-gram as an integer with one digit per token. The largest digit value is the start/end-of-text token.
    base = vocabulary.size + 1
    if not 1 <= order <= math.log(2**63, base):
        raise ValueError(
            f"With this vocabulary the order must be 1 to {int(math.log(2**63, base))}"
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.expr("is_target IS TRUE AS is_target"),
        sanitize_text(),
    )
    texts = texts.selectExpr("*", f"int(crc32(text) % {N_FOLDS}) AS fold")
    tokens = materialize_large(
        texts.mapInArrow(partial(_tokenize, vocabulary, block_bytes), _TOKENS_SCHEMA)
    )
    with scratch_scope() as keep:
        block_ngrams = materialize_large(
            tokens.drop("doc_id").mapInArrow(
                partial(_count_ngrams, base, order), _BLOCK_NGRAMS_SCHEMA
            )
        )
        models = fit_ngram_models(block_ngrams, base, order)
        losses = models.selectExpr(
            "gram", *(f"float(-log2({model})) AS {model}" for model in MODEL_NAMES)
        )
        block_losses = keep(
            materialize_large(
                salted_join(
                    block_ngrams.select("block", "gram"), losses, ["gram"], "inner"
                )
            )
        )

    def score_block(block: pa.Table, ngram_losses: pa.Table) -> pa.Table:
        ngrams, offsets = _extract_ngrams(block["ids"].combine_chunks(), base, order)
        indices = pc.index_in(ngrams, ngram_losses["gram"]).to_numpy()
        token_counts = np.diff(offsets)
        mean_losses = np.array(
            [
                segment_sums(ngram_losses[model].to_numpy()[indices], offsets)
                / token_counts
                for model in MODEL_NAMES
            ]
        )
        columns = [
            block["doc_id"],
            token_counts,
            np.choose(block["fold"], mean_losses),
            mean_losses[-1],
            block["is_target"],
        ]
        return pa.table(
            columns,
            ["doc_id", "n_tokens", "target_loss", "background_loss", "is_target"],
        )

    # Use more partitions than blocks so that few blocks share a task, regardless of the session config.
    num_partitions = 2 * tokens.select("block").distinct().count() + 1
    blocks, losses = (
        df.repartition(num_partitions, "block").groupBy("block")
        for df in (tokens, block_losses)
    )
    scored = blocks.cogroup(losses).applyInArrow(score_block, _SCORES_SCHEMA)
    return scored.selectExpr(
        "* EXCEPT (is_target)", "target_loss - background_loss AS score", "is_target"
    )


def fit_ngram_models(counts: DataFrame, base: int, order: int) -> DataFrame:
    """Fit every model in MODEL_NAMES from partial ``gram`` counts and return a materialized table of probabilities.

    P(token | context) = (count + followers * P(token | shorter context)) / (context count + followers),
    where followers is the number of distinct tokens seen after the context. Unigrams are interpolated
    with the uniform distribution, and an unseen context backs off to the lower-order model.
    """
    total_counts = materialize_large(
        counts.groupBy("gram").agg(
            *to_columns(*(f"sum({model}) AS {model}" for model in MODEL_NAMES))
        )
    )
    ngrams = total_counts.selectExpr(
        "*", f"gram DIV {base} AS context", f"gram % {base ** (order - 1)} AS suffix"
    )
    agg_exprs = (
        f"(sum({model}) AS total, count_if({model} > 0) AS followers) AS after_{model}"
        for model in MODEL_NAMES
    )
    context_stats = materialize_large(
        ngrams.groupBy("context").agg(*to_columns(*agg_exprs))
    )
    ngram_stats = salted_join(ngrams, context_stats, ["context"], "inner")
    if order == 1:
        ngram_stats = ngram_stats.selectExpr(
            "*", *(f"{double(1 / base)} AS shorter_{model}" for model in MODEL_NAMES)
        )
    else:
        lower_order_models = fit_ngram_models(
            ngrams.selectExpr("suffix AS gram", *MODEL_NAMES), base, order - 1
        )
        backoff_probs = lower_order_models.selectExpr(
            "gram AS suffix", *(f"{model} AS shorter_{model}" for model in MODEL_NAMES)
        )
        ngram_stats = salted_join(
            ngram_stats, backoff_probs, ["suffix"], "inner", like=ngrams
        )

    def build_probability_sql(model: str) -> str:
        stats_col = f"after_{model}"
        backoff_col = f"shorter_{model}"
        return f"nvl(try_divide({model} + {stats_col}.followers * {backoff_col}, {stats_col}.total + {stats_col}.followers), {backoff_col})"

    return materialize_large(
        ngram_stats.selectExpr(
            "gram",
            *(f"{build_probability_sql(model)} AS {model}" for model in MODEL_NAMES),
        )
    )


def _tokenize(
    vocabulary: Vocabulary, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    for block_id, block in iter_numbered_blocks(batches, block_bytes):
        metadata = block.drop_columns("text").append_column(
            "block", pa.repeat(block_id, block.num_rows)
        )
        yield metadata.append_column("ids", encode(block["text"]))


def _extract_ngrams(
    token_ids: pa.ListArray, base: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded n-gram ending at each token (including end-of-text), and each text's offset into them."""
    token_offsets = list_offsets(token_ids)
    boundary_token = base - 1
    offsets = token_offsets + np.arange(len(token_offsets))
    tokens = np.insert(
        token_ids.flatten().to_numpy(), token_offsets[1:], boundary_token
    )
    ngrams = tokens.astype(np.int64)
    for lag in range(1, order):
        tokens = np.roll(tokens, 1)
        tokens[offsets[:-1]] = boundary_token
        ngrams += tokens * np.int64(base**lag)
    return ngrams, offsets


def _count_ngrams(
    base: int, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for block_id in np.unique(block_ids):
            rows = batch.filter(block_ids == block_id)
            ngrams, offsets = _extract_ngrams(rows["ids"], base, order)
            encoded = pa.array(ngrams).dictionary_encode()
            codes, num_distinct = encoded.indices.to_numpy(), len(encoded.dictionary)
            # Count non-target documents as an extra fold.
            folds = np.repeat(
                np.where(rows["is_target"], rows["fold"], N_FOLDS).astype(np.int8),
                np.diff(offsets),
            )
            counts = np.array(
                [
                    np.bincount(codes[folds == fold], minlength=num_distinct)
                    for fold in range(N_FOLDS + 1)
                ]
            )
            model_counts = [
                *(counts[:N_FOLDS].sum(axis=0) - counts[:N_FOLDS]),
                counts.sum(axis=0),
            ]
            yield pa.record_batch(
                [np.full(num_distinct, block_id), encoded.dictionary, *model_counts],
                ["block", "gram", *MODEL_NAMES],
            )
