"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns and update ``n_chars`` where the text changed. Empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.llm import packing, quality, repeats, secrets, simhash
from parcelreach.llm.frames import unique_column_name
from parcelreach.llm.queries import PACKING_TOKENIZER, document_site, read_corpus_table
from parcelreach.llm.word_cache import get_vocabulary_path
from parcelreach.workspace import snapshot


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``labels`` and drop the documents it rejects, including null and blank texts."""
    classifier = quality.fit_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(docs, classifier, *document_site())


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the lowest ID. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of over 50 words, or of 400 bytes, and drop documents left empty.

    Null and empty texts pass through unchanged. IDs are ignored, so the passages of duplicate rows count as duplicates.
    """
    return _apply_text_transform(
        docs, partial(repeats.remove_repeats, words=repeats.PASSAGE_WORDS)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plaintext and encoded secrets with a placeholder. All rows are kept, and null text stays null."""
    return _apply_text_transform(docs, secrets.redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in the 4,096-token sequences.

    Null or empty text yields one chunk with only the end token. Duplicate rows are kept; other columns are dropped.
    """
    chunks_df = packing.tokenize_into_pieces(
        docs, get_vocabulary_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(chunks_df).selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    original_hash_col = unique_column_name(docs, "before")
    transformed_df = transform(docs.withColumn(original_hash_col, F.xxhash64("text")))
    n_chars = F.when(
        F.xxhash64("text") == F.col(original_hash_col), F.col("n_chars")
    ).otherwise(F.length("text"))
    return transformed_df.withColumn("n_chars", n_chars).drop(original_hash_col)
