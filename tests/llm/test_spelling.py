"""The words in this module are synthetic test data, and many are intentionally misspelled."""

from collections import Counter
from random import Random

import pytest

from parcelreach.llm.spelling import find_spelling_variants, extract_word_occurrences
from parcelreach.workspace import create_local_df
from tests.llm.corpus import documents, sorted_rows


def is_within_one_edit(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(longer) - len(shorter) > 1 or shorter == longer:
        return False
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_length + (len(shorter) == len(longer)) :]
        == longer[prefix_length + 1 :]
    )


def find_variants_brute_force(counts, neighbours=None):
    """Return the expected spelling variant rows, comparing all word pairs unless ``neighbours`` is provided."""
    neighbours = neighbours or {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbours.items()
        if counts[candidate] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in counts.items()
    )


def build_occurrences(spark, counts):
    counts_df = create_local_df(spark, list(counts.items()), "word string, n int")
    return counts_df.selectExpr("word", "explode(sequence(1, n)) AS rank", "n")


@pytest.mark.parametrize("section_length", [1, 3, 32])
def test_groups_match_brute_force(spark, section_length):
    rng = Random(13)
    words = ("".join(rng.choices("aaab$:😀￿", k=rng.randint(0, 7))) for _ in range(900))
    counts = {word: rng.choice([1, 1, 1, 5, 5, 25, 125]) for word in words}
    result_df = find_spelling_variants(
        build_occurrences(spark, counts | {None: 9}),
        0,
        1,
        section_length=section_length,
    )
    assert sorted_rows(result_df.collect()) == find_variants_brute_force(counts)


def test_resolves_root_of_long_variant_chain(spark):
    counts = {"b" * i + "a" * (7 - i): 5**i for i in range(8)}
    actual = find_spelling_variants(
        build_occurrences(spark, counts), min_count=1
    ).collect()
    assert sorted_rows(actual) == find_variants_brute_force(counts) and {
        row.root for row in actual
    } == {"b" * 7}


def test_finds_variants_of_very_long_word(spark):
    word = "".join(Random(14).choices("abé", k=64_000))
    variants = (
        word[:-1],
        word[1:],
        f"{word[:31_999]}x{word[31_999:]}",
        f"{word[:32]}x{word[33:]}",
        f"x{word}x",
    )
    counts = {word: 25} | dict.fromkeys(variants, 5)
    assert sorted_rows(
        find_spelling_variants(build_occurrences(spark, counts)).collect()
    ) == find_variants_brute_force(counts)


def test_finds_variants_in_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Coloured ÉCOLES écoles short coloured1colored"),
    ] * 5 + [(3, "COLOURED " * 15)]
    docs_df = documents(spark, [*rows, (4, "seldom " * 4)]).selectExpr(
        "*", "1 AS word", "2 AS n"
    )
    counts = Counter(coloured=25, colored=5, Écoles=5, écoles=5)
    assert sorted_rows(
        find_spelling_variants(extract_word_occurrences(docs_df)).collect()
    ) == find_variants_brute_force(counts)


def test_empty_table(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(documents(spark, []))).collect()
        == []
    )
