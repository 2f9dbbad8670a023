"""Jobs that run the corpus operators on the tables of a data directory, with production parameters.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelwatch.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    language_id,
    licences,
    lm_scoring,
    merkle_manifest,
    near_dedup,
    packing,
    sentence_pieces,
    token_alignment,
)
from gavelwatch.llm.frames import read_corpus_table, materialize_large
from gavelwatch.llm.licence_templates import STANDARD_TEMPLATES, load_templates
from gavelwatch.llm.token_counts import INSERT, TokenRollupStore, count_tokens
from gavelwatch.llm.vocabularies import (
    BYTE_BPE,
    MULTILINGUAL_BYTE_BPE,
    WORD_BPE,
    load_vocabulary,
)
from gavelwatch.llm.words import list_offsets, to_python_strings
from gavelwatch.sources.files import escape_glob

__all__ = [
    "align_documents",
    "align_tokenizers",
    "build_manifest",
    "encode_and_decode",
    "encode_and_decode_pieces",
    "encode_pieces",
    "find_changed_documents",
    "find_exact_duplicates",
    "find_near_duplicates",
    "fingerprint_documents",
    "fit_languages",
    "identify_languages",
    "map_vocabularies",
    "pack_documents",
    "scan_licences",
    "score_documents",
    "update_token_totals",
    "verify_documents",
]

# Token id appended to every packed document.
END_OF_DOCUMENT_ID = 1


def update_token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Idempotently add the documents in ``data_dir`` to the stored token totals, and return the totals.

    Rows are treated as inserts unless the table has a ``change`` column. The directory path is the batch id.
    """
    docs = read_corpus_table(spark, data_dir)
    changes = (
        docs if "change" in docs.columns else docs.withColumn("change", F.lit(INSERT))
    )
    tokenizers = {
        name: load_vocabulary(name, tokenizer_dir) for name in (BYTE_BPE, WORD_BPE)
    }
    store = TokenRollupStore(spark, output_dir)
    store.commit(count_tokens(changes, tokenizers), data_dir.rstrip("/"))
    return store.totals()


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-independent fingerprint of each document's paragraphs."""
    return fingerprints.fingerprint_documents(read_corpus_table(spark, data_dir))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, weighted Jaccard of at least 0.8)."""
    return near_dedup.cluster_near_duplicates(read_corpus_table(spark, data_dir))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, data_dir))


def identify_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. The third of the documents marked ``held_out`` is excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    vocabulary = load_vocabulary(MULTILINGUAL_BYTE_BPE, tokenizer_dir)
    model = language_id.fit_language_model(docs.filter(~_is_held_out()), vocabulary)
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fit_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """A language model of all labelled documents. Stored as ``language_model.parquet``, it serves the pipeline."""
    vocabulary = load_vocabulary(MULTILINGUAL_BYTE_BPE, tokenizer_dir)
    return language_id.fit_language_model(
        read_corpus_table(spark, data_dir), vocabulary
    ).to_frame(spark)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document piece."""
    return packing_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``pack_documents``, for any DataFrame. A checksum replaces each piece's ids to avoid shuffling tokens."""
    pieces = packing.split_into_pieces(
        docs,
        load_vocabulary(WORD_BPE, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        with_ids=False,
    )
    return packing.pack_pieces(pieces)


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequences described by ``packing_layout``, with one row of token ids per sequence."""
    pieces = packing.split_into_pieces(
        docs, load_vocabulary(WORD_BPE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def score_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document by cross-entropy difference, targeting the high-quality, non-toxic ones in ``labels``."""
    target_labels = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    targets = materialize_large(
        target_labels.selectExpr("doc_id", "true AS is_target").distinct()
    )
    docs = (
        read_corpus_table(spark, data_dir)
        .select("doc_id", "text")
        .join(targets, "doc_id", "left")
    )
    return lm_scoring.cross_entropy_difference(
        docs, load_vocabulary(BYTE_BPE, tokenizer_dir)
    )


def scan_licences(
    spark: SparkSession, data_dir: str, templates_dir: str | None = None
) -> DataFrame:
    """Detect each document's declared licences, using the standard templates and any ``<licence>.txt`` in ``templates_dir``."""
    custom_templates = load_templates(templates_dir) if templates_dir else []
    return licences.scan_licences(
        read_corpus_table(spark, data_dir), [*STANDARD_TEMPLATES, *custom_templates]
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; return the token count and digests of the ids and decoded text."""
    vocabulary = load_vocabulary(BYTE_BPE, tokenizer_dir)
    return byte_bpe.encode_documents(
        read_corpus_table(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(byte_bpe.pack_ids(F.col("ids"), vocabulary), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, including the BOS and EOS ids."""
    model = sentence_pieces.PieceModel.load(folder=tokenizer_dir)
    return sentence_pieces.encode_documents(read_corpus_table(spark, data_dir), model)


def encode_and_decode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece; return the token count and digests of the ids and decoded text."""
    model = sentence_pieces.PieceModel.load(folder=tokenizer_dir)
    return sentence_pieces.encode_documents(
        read_corpus_table(spark, data_dir), model
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode_ids(F.col("ids"), model), 256).alias(
            "decoded_sha256"
        ),
    )


def align_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level and SentencePiece ids, with their alignment groups, overlaps and links."""
    return token_alignment.align_documents(
        read_corpus_table(spark, data_dir), *_load_alignment_tokenizers(tokenizer_dir)
    )


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Summarize each document's byte-level to SentencePiece token alignment and the corpus frequency of its links."""

    def hash_groups(alignment: token_alignment.Alignment) -> pa.Array:
        serialized = to_python_strings(alignment.written_groups().cast(pa.binary()))
        return pa.array(
            [
                hashlib.sha256(groups).hexdigest() if groups else ""
                for groups in serialized
            ]
        )

    docs = read_corpus_table(spark, data_dir)
    derived_columns = {"groups_sha256 STRING": hash_groups}
    scored = token_alignment.score_links(
        docs, *_load_alignment_tokenizers(tokenizer_dir), derived_columns
    )
    return scored.select(
        "doc_id",
        *token_alignment.SIZE_COLUMNS,
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256"
    )


def map_vocabularies(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return every aligned pair of byte-level and SentencePiece ids, with its document frequency."""
    return token_alignment.count_linked_pairs(
        read_corpus_table(spark, data_dir), *_load_alignment_tokenizers(tokenizer_dir)
    )


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle manifest with each document's leaf hash, source subroot, dataset root and inclusion proof."""
    return merkle_manifest.build_manifest(read_corpus_table(spark, data_dir))


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str, root: str
) -> DataFrame:
    """Verify each document against a trusted Merkle root, using the proofs in a stored ``build_manifest`` result."""
    manifest = spark.read.parquet(escape_glob(manifest_dir))
    return merkle_manifest.verify_documents(
        read_corpus_table(spark, data_dir), manifest, root
    )


def find_changed_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return the rows added or removed since a ``build_manifest`` result was stored; empty if nothing changed."""
    return merkle_manifest.compare_manifests(
        spark.read.parquet(escape_glob(manifest_dir)), build_manifest(spark, data_dir)
    )


def _load_alignment_tokenizers(
    folder: str | None,
) -> tuple[token_alignment.ByteTokenizer, ...]:
    return token_alignment.ByteLevelTokenizer.load(
        folder=folder
    ), sentence_pieces.PieceModel.load(folder=folder)


def _ids_digest(ids: Column) -> Column:
    """Compute the SHA-256 of token ids serialized as little-endian 32-bit integers."""

    @F.arrow_udf("STRING")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                hashlib.sha256(flat_ids[start:end]).hexdigest()
                for start, end in pairwise(list_offsets(id_lists))
            ]
        )

    return hash_ids(ids)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
