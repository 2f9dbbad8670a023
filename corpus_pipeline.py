"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --py-files gavelwatch.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages except
the last only filter rows and preserve any extra columns, regardless of their names. Every stage processes
texts of any length without truncation, and returns an empty DataFrame for empty input.
"""

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession

from gavelwatch.llm.exact_dedup import drop_exact_duplicates
from gavelwatch.llm.frames import read_corpus_table, materialize_large
from gavelwatch.llm.jobs import packing_layout, token_sequences
from gavelwatch.llm.language_id import (
    LanguageModel,
    fit_language_model,
    filter_by_language,
)
from gavelwatch.llm.near_dedup import drop_near_duplicates
from gavelwatch.llm.vocabularies import MULTILINGUAL_BYTE_BPE, load_vocabulary
from gavelwatch.session import get_session
from gavelwatch.sources.files import SharedPath
from gavelwatch.sources.scratch import release, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that cannot be confidently assigned to one known language.

    This drops null or empty texts, texts without letters, unseen scripts, random letters, and ties between two
    languages. The model is loaded from ``language_model.parquet`` in the data directory if it exists, and is
    otherwise fitted on rows with a non-null ``lang``. If there are no labels either, the stage warns and treats
    the corpus as monolingual, so only outliers are dropped. Duplicate rows get the same result.
    """
    vocabulary = load_vocabulary(MULTILINGUAL_BYTE_BPE)
    if SharedPath(spark, f"{sf_dir}/language_model.parquet").exists():
        model = LanguageModel.from_frame(
            read_corpus_table(spark, sf_dir, "language_model"), vocabulary
        )
    elif docs.filter("lang IS NOT NULL").isEmpty() and not docs.isEmpty():
        warnings.warn(
            "No language labels and no stored model: the corpus is taken for one language",
            stacklevel=2,
        )
        model = fit_language_model(
            docs.selectExpr("text", "'unlabelled' AS lang"), vocabulary
        )
    else:
        model = fit_language_model(docs, vocabulary)
    return filter_by_language(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, including fully duplicate rows.

    Keeps the longest document, breaking ties by lowest id. Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, which also removes fully duplicate rows.

    Keeps the document with the lowest id. Null text is treated as empty.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the layout of document chunks in 4,096-token sequences, with a checksum instead of the token ids.

    Only documents longer than one sequence are split. A null or empty text yields just the end-of-text token,
    duplicate rows are all packed, and chunks of equal length are ordered by id.
    """
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, stages: list | None = None) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES if stages is None else stages:
        with scratch_scope() as retain:
            result = retain(materialize_large(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline and write either the packing layout or the token sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result")
    parser.add_argument(
        "--tokens", action="store_true", help="write one row of token ids per sequence"
    )
    args = parser.parse_args()
    spark = get_session("corpus pipeline")
    if args.tokens:
        token_sequences(run(spark, args.data_dir, STAGES[:-1])).write.parquet(
            args.output_dir
        )
    else:
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
