"""Queries that run each corpus operator with production settings, given a session and a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`pages` (page_id, url, html). Vocabulary files are loaded from TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    zeroifnull,
)

from assaylake.llm.decision_list import learn_decision_list
from assaylake.llm.decontamination import flag_contamination
from assaylake.llm.language_id import identify_language, learn_profiles
from assaylake.llm.line_dedup import remove_repeated_lines
from assaylake.llm.page_differencing import extract_main_text
from assaylake.llm.piece_sampling import sample_segmentations
from assaylake.llm.simhash_dedup import cluster_by_simhash
from assaylake.llm.substring_dedup import remove_repeated_substrings
from assaylake.llm.tasks import get_tokenizer_path
from assaylake.llm.text_statistics import (
    COUNT_COLUMNS,
    RATIO_COLUMNS,
    fails_base_rules,
    text_statistics,
)
from assaylake.llm.token_shards import TokenStore
from assaylake.llm.toxicity import fit_toxicity, score_toxicity
from assaylake.operators.frames import lookup_join
from assaylake.session import unique_folder_path, stage

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, with scores and a round-trip check."""
    return sample_segmentations(
        read_table(spark, sf_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched item ids and similarity."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "similarity", "item_ids")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or over 50 words from each document, and report their positions."""
    return remove_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a compressed token store, and read back each one's location, length and checksum."""
    store = TokenStore(spark, unique_folder_path(spark))
    store.write(
        read_table(spark, sf_dir, "documents"),
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return store.checksums()


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the rules learned from the labels.

    `rule` is the first learned rule that rejects the document. Conflicting labels resolve to good quality.
    """
    statistics = stage(
        text_statistics(
            read_table(spark, sf_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )
    labelled = lookup_join(
        statistics, _read_labels(spark, sf_dir, "quality"), "doc_id", how="inner"
    )
    rules = learn_decision_list(labelled, RATIO_COLUMNS, reject=col("quality") == 0)
    evaluated = statistics.withColumns(
        {"base_failed": fails_base_rules(), "rule": rules.first_match()}
    )
    passes_rules = ~col("base_failed") & isnull("rule")
    return evaluated.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", passes_rules.alias("kept"), "rule"
    )


def deduplicated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes, and return byte counts and a digest of the remaining text.

    `n_repeated` counts the removed bytes plus those in repeated passages of over 50 words that are too short to remove.
    """
    n_repeated = aggregate(
        "repeats",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return remove_repeated_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_repeated.alias("n_repeated"),
    )


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate cluster (Hamming distance <= 3)."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return cluster_by_simhash(docs, shingle_words=3, max_distance=3).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on four of five folds. The other fold is `held_out`."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(folds=5, fold=0)
    )
    predictions = identify_language(docs, learn_profiles(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on two of three folds. The other fold is `held_out`.

    Only positive (toxic) labels are used as examples. The class prior is the positive rate among the training labels.
    """
    held_out = _is_held_out(folds=3, fold=1)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out)
    labels = (
        _read_labels(spark, sf_dir, "toxic")
        .select("*", held_out)
        .filter("NOT held_out")
    )
    (prior,) = labels.agg(zeroifnull(avg("toxic"))).first()
    model = fit_toxicity(docs.filter("NOT held_out"), labels.filter("toxic = 1"), prior)
    return score_toxicity(docs, model, threshold=0.7).drop("text")


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    return extract_main_text(
        read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(label_col).alias(label_col))
    )


def _is_held_out(folds: int, fold: int) -> Column:
    """Flag documents whose id hashes to `fold`. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % folds == fold, lit(True)
    ).alias("held_out")
