"""Map rare spellings to a frequent word at edit distance 1 using a sorted permuterm index.

Based on Garfield, "The Permuterm Subject Index" (1976). Append an end marker to a word and rotate it so that a given
letter comes last: 'house' gives 'se$ho' + 'u'. Words that differ only at that position have a rotation with the same
*prefix* ('horse' gives 'se$ho' + 'r'), and the word with that letter deleted has the prefix as a full rotation ('hose'
gives 'se$ho'). Sorting rotations by prefix therefore makes neighbours adjacent, in groups bounded by the alphabet size.
"""

import hashlib
import string
from collections.abc import Iterator
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.workspace import (
    materialize_with_metrics,
    snapshot,
    temporary_snapshots,
)

LETTER_CHAR_CLASS = r"A-Za-zÀ-ÿ"
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
MIN_FREQUENCY_RATIO = 5
# Rotations take space quadratic in the word length, so words are rotated in sections of this many code points.
SECTION_LENGTH = 32


def extract_word_occurrences(
    docs: DataFrame, letters: str = LETTER_CHAR_CLASS, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return a ``doc_id, word`` row for each maximal run of at least ``min_length`` ``letters`` in ``text``.

    A-Z is lowercased. Null and empty texts produce no rows, duplicates are kept, and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select("doc_id", F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = MIN_WORD_COUNT,
    min_ratio: float = MIN_FREQUENCY_RATIO,
    section_length: int = SECTION_LENGTH,
) -> DataFrame:
    """Return the count ``n`` and likely correction of each distinct ``word`` meeting ``min_length`` and ``min_count``.

    ``n_near`` counts the other qualifying words that differ by one inserted, deleted or substituted code point. The
    most frequent one, with ties broken by code-point order, is the corrected ``form`` if its count ``form_n`` is at
    least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last word in the chain of corrections, or
    the word itself if it has no correction.

    Each input row is one occurrence. Null words and other columns are ignored, and empty input returns no rows.
    """
    if min_ratio <= 1 or section_length < 1:
        raise ValueError(
            "A form must be more frequent than its variants, and a section can't be empty."
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    # The candidate with the lowest rank is the best correction. The rank is also a fixed-size surrogate key.
    words = snapshot(
        counts.orderBy(F.desc("n"), "word").withColumn(
            "rank", F.monotonically_increasing_id()
        )
    )
    agg_exprs = F.sum("neighbours").alias("n_near"), F.min("best").alias("form_rank")
    neighbour_stats = neighbours(words, section_length).groupBy("rank").agg(*agg_exprs)
    forms = words.selectExpr("rank AS form_rank", "struct(rank, word, n) AS form")
    variants = words.join(neighbour_stats, "rank", "left").join(
        forms, "form_rank", "left"
    )
    variants = snapshot(
        variants.withColumn(
            "form", F.when(F.col("form.n") >= F.col("n") * min_ratio, F.col("form"))
        )
    )
    roots = _resolve_roots(
        variants.filter("form IS NOT NULL").selectExpr("rank", "form AS root")
    )
    return variants.join(roots, "rank", "left").selectExpr(
        "word",
        "form.word AS form",
        "coalesce(root.word, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form.n AS form_n",
    )


def neighbours(words: DataFrame, section_length: int = SECTION_LENGTH) -> DataFrame:
    """Return the ``neighbours`` count and ``best`` (lowest) neighbour rank per word ``rank`` and shared ``prefix``.

    Words must be distinct. Those sharing a prefix are all one edit apart, so window functions compute both values
    without a self-join. Deleting any letter from a run of repeats gives the same word, so only the first is counted.
    """
    rotations = explode_rotations(words, section_length).repartitionByRange("prefix")
    window_sql = "OVER (PARTITION BY prefix ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    prefix_stats = rotations.selectExpr(
        "*",
        f"count_if(is_whole) {window_sql} AS shorter",
        f"count_if(NOT is_whole) {window_sql} AS longer",
        f"count_if(opens_run) {window_sql} AS insertions",
        f"min(rank) {window_sql} AS first",
        f"nth_value(rank, 2) {window_sql} AS second",
    )
    return prefix_stats.filter("second IS NOT NULL").selectExpr(
        "rank",
        "prefix",
        "if(is_whole, insertions, longer - 1 + if(opens_run, shorter, 0)) AS neighbours",
        "if(rank = first, second, first) AS best",
    )


def explode_rotations(
    words: DataFrame, section_length: int = SECTION_LENGTH
) -> DataFrame:
    """Explode each word into ``prefix`` rows holding its rotations, both in full and without the last letter."""

    def rotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked_words = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        rows = (
            (rank, *rotation)
            for rank, word in ranked_words
            for rotation in _iter_rotations(word, section_length)
        )
        for chunk in batched(rows, 50_000):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))),
                ["rank", "prefix", "is_whole", "opens_run"],
            )

    schema = "rank long, prefix string, is_whole boolean, opens_run boolean"
    return words.select("rank", "word").mapInArrow(rotate_batches, schema)


def _iter_rotations(word: str, size: int) -> Iterator[tuple[str, bool, bool]]:
    """Yield ``(prefix, is_whole, opens_run)`` for each rotation.

    Each prefix starts with the position of the end marker, so words can safely contain the marker character.
    """
    for start, section, marker in _iter_sections(word, size, size):
        for i, letter in enumerate(section):
            yield f"{i} {section[i + 1 :]}{marker}{section[:i]}", False, start + i == 0 or word[
                start + i - 1
            ] != letter
    # These sections are one letter shorter, so a single insertion turns them into the sections above.
    for _, section, marker in _iter_sections(word, size, size - 1):
        for i in range(len(section) + 1):
            yield f"{i} {section[i:]}{marker}{section[:i]}", True, False


def _iter_sections(word: str, step: int, size: int) -> Iterator[tuple[int, str, str]]:
    """Yield each section's start offset, text and end marker. The marker includes digests of any surrounding text."""
    starts = range(0, len(word) + 1, step)
    prefix_digests = accumulate(
        (word[start - step : start] for start in starts[1:]), _chain_digest, initial=""
    )
    suffix_digests = accumulate(
        (word[start + size : start + size + step] for start in reversed(starts)),
        _chain_digest,
        initial="",
    )
    for start, prefix_digest, suffix_digest in zip(
        starts, prefix_digests, reversed(list(suffix_digests))
    ):
        yield start, word[start : start + size], f"${prefix_digest}:{suffix_digest}"


def _chain_digest(digest: str, letters: str) -> str:
    return (
        letters
        and hashlib.blake2b(f"{digest}:{letters}".encode(), digest_size=16).hexdigest()
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``rank``'s final ``root`` by pointer jumping. Paths are short because counts grow geometrically."""
    with temporary_snapshots(edges.sparkSession) as temp_snapshot:
        while True:
            next_hops = edges.selectExpr("rank AS via", "root AS further")
            updated = edges.join(next_hops, F.col("root.rank") == F.col("via"), "left")
            updated = updated.selectExpr(
                "rank", "coalesce(further, root) AS root", "via IS NOT NULL AS moved"
            )
            updated, metrics = materialize_with_metrics(
                updated, temp_snapshot, moved="count_if(moved)"
            )
            edges = updated.drop("moved")
            if not metrics["moved"]:
                return snapshot(edges)
