"""Convert raw documents to training tokens: language filter, line dedup, near dedup, decontamination, SentencePiece.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns.

    spark-submit corpus_pipeline.py <folder with documents.parquet and benchmark.parquet> <output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from assaylake.llm.decontamination import flag_contamination
from assaylake.llm.documents import unpack_row
from assaylake.llm.language_id import UNDETERMINED, identify_language, learn_profiles
from assaylake.llm.line_dedup import remove_repeated_lines
from assaylake.llm.piece_sampling import sample_segmentations
from assaylake.llm.queries import PIECE_MODEL, read_table
from assaylake.llm.simhash_dedup import drop_near_duplicates
from assaylake.llm.tasks import get_tokenizer_path
from assaylake.session import get_session, stage

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents, and keep documents that score above `MIN_LANGUAGE_SCORE`.

    A null `lang` is filled with the predicted language. Texts that are null, empty or contain no letters are dropped.
    If no document has a language label, no language can be identified and all documents are dropped.
    """
    predictions = identify_language(_wrap_rows(docs), learn_profiles(docs))
    identified_df = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") > MIN_LANGUAGE_SCORE)
    )
    return unpack_row(
        identified_df.select(
            col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
        )
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences of at least three lines or over 50 words, and recompute `n_chars`.

    Documents left blank are dropped.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    # The operator shuffles and sorts all input columns, so `row` must not hold a second copy of the text.
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", col("row").withField("text", lit(""))
    )
    deduplicated_df = remove_repeated_lines(wrapped_df, min_lines=3, min_words=51)
    return unpack_row(
        deduplicated_df.filter(col("text").rlike(r"\S")).select(row.alias("row"))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_row(flagged_df.filter("NOT contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, and check that each decodes to the input text."""
    return sample_segmentations(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, encode = (transform for _, transform in STAGES)
    for transform in filters:
        docs = stage(transform(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original columns in `row`, so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sampled SentencePiece ids."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the ids, as Parquet")
    args = parser.parse_args()
    run(get_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
