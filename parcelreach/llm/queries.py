"""Queries that run each operator on a full table from a Parquet directory, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelreach.llm import (
    embedding_dedup,
    main_text,
    packing,
    quality,
    repeats,
    secrets,
    simhash,
    vector_search,
)
from parcelreach.llm.byte_bpe import ByteBpe
from parcelreach.llm.licenses import with_licenses
from parcelreach.llm.word_cache import get_vocabulary_path
from parcelreach.workspace import snapshot

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Brute-force DuckDB equivalent of ``nearest_embeddings``, comparing every query with every row.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_site() -> tuple[Column, Column]:
    """Return the ``source`` and ``lang`` columns as proxies for host and path, since documents have no URL."""
    return F.col("source"), F.col("lang")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th id by inner product after quantisation, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.quantize(F.col("embedding")).alias("vector")
    )
    return vector_search.search_top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        get_vocabulary_path(PACKING_TOKENIZER),
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, and spans of both plaintext and encoded ones."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = secrets.with_secret_findings(docs, whole_matches=True)
    spans_template = (
        "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    )
    return scanned.withColumn(
        "plain", F.expr("filter(secrets, s -> size(s.encodings) = 0)")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in secrets.SECRET_RULES
        ),
        f"sha2({spans_template.format('plain')}, 256) AS base_sha256",
        f"{spans_template.format('secrets')} AS spans",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = main_text.with_main_text(pages, main_text.fit_labeller(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    codec = ByteBpe(spark, get_vocabulary_path(BYTE_RANKS))
    return codec.round_trip(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint in hexadecimal and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text log-odds, site prior, posterior quality and ``keep`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    classifier = quality.fit_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    scored = snapshot(quality.with_text_log_odds(docs, classifier).drop("text"))
    sites = quality.compute_site_posteriors(scored, *document_site())
    return quality.with_quality(scored, sites, classifier, *document_site())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte passages, with a digest of the remaining bytes.

    Many passages of over 50 words are shorter than 400 bytes. Such repeats are also removed from the training ``text``.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeats.with_repeats_removed(docs, words=repeats.PASSAGE_WORDS)
    cleaned = cleaned.withColumn(
        "n_removed",
        F.expr("aggregate(repeated_spans, 0L, (n, span) -> n + span.end - span.start)"),
    )
    return cleaned.selectExpr(
        "doc_id",
        "length(kept_bytes) + n_removed AS n_bytes",
        "n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "clean_text AS text",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, mentioned or quoted labels, and best template coverage."""
    scanned = with_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    labels_template = "array_join(array_sort(array_distinct({})), ',')"
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        f"{labels_template.format('mentions.label')} AS base_labels",
        f"{labels_template.format('mentions.label || licenses.label')} AS labels",
        "license_score AS score",
    )
