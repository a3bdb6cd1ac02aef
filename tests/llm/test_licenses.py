"""The documents in these tests, including the edits to their license texts, are synthetic."""

import re
from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from parcelreach.llm import queries
from parcelreach.llm.license_texts import LICENSE_PHRASES, TEMPLATES
from parcelreach.llm.licenses import (
    LicenseRules,
    LicenseScanner,
    drop_licensed,
    read_templates,
    with_licenses,
)
from parcelreach.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, prose, sorted_rows, write_documents

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def extract_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def scan(text, rules=LicenseRules()):
    """Return the text's license matches as (matched text, label, coverage) tuples, along with its score."""
    _, _, licenses, scores = LicenseScanner(rules).scan(
        pa.array(["an earlier téxt", text])
    )
    return [
        (text[start:end], label, coverage)
        for start, end, label, coverage, _ in licenses[1]
    ], scores[1]


@given(
    st.lists(TOKENS, max_size=4),
    st.lists(st.integers(0, 3), max_size=20),
    st.integers(1, 3),
)
def test_matching_statistics_match_brute_force(sequences, text, min_length):
    automaton = SuffixAutomaton(sequences, min_length)
    for stop, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = {
            (sequence_id, end): [
                *(a == b for a, b in zip(text[:stop][::-1], tokens[:end][::-1])),
                False,
            ].index(False)
            for sequence_id, tokens in enumerate(sequences)
            for end in range(1, len(tokens) + 1)
        }
        assert length == max(match_lengths.values(), default=0)
        assert automaton.matches(state, length) == {
            position: n for position, n in match_lengths.items() if n >= min_length
        }


def test_every_template_matches_fully_with_correct_label():
    rng = Random(12)
    for label, templates in TEMPLATES.items():
        for template in templates:
            quoted = "\n * ".join(template.upper().split()).rstrip("./")
            assert scan(f"{prose(rng, 30)} 😀 {quoted}\n{prose(rng, 30)}") == (
                [(quoted, label, 1.0)],
                1.0,
            )


def test_edited_licenses_keep_their_label():
    rng, correct = Random(13), []
    for label, (template, *_) in list(TEMPLATES.items()) * 10:
        if len(words := extract_words(template)) >= 30:
            for _ in range(len(words) // 25):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = prose(
                    rng, rng.randint(0, 5)
                ).split()
            correct.append(
                [match[1] for match in scan(f"{prose(rng, 20)} {' '.join(words)}")[0]]
                == [label]
            )
    assert len(correct) >= 80 and sum(correct) >= 0.95 * len(correct)


def test_match_chains_respect_template_order_and_max_gap(tmp_path):
    (tmp_path / "Own.txt").write_text(" ".join(f"w{i}" for i in range(20)))
    rules = LicenseRules(read_templates(str(tmp_path)), max_gap=3)
    head = " ".join(f"w{i}" for i in range(8))
    tail = " ".join(f"w{i}" for i in range(10, 20))
    assert scan(f"{head} a b c {tail}", rules) == (
        [(f"{head} a b c {tail}", "own", 0.9)],
        0.9,
    )
    assert (
        scan(f"{head} a b c d {tail}", rules)
        == scan(f"{tail} {head}", rules)
        == ([], 0.5)
    )
    assert (
        scan(f"{head} {tail}. " * 3, rules)[0] == [(f"{head} {tail}", "own", 0.9)] * 3
    )
    assert LicenseScanner(rules).scan(pa.array([f"{head} {tail}"]))[2][0][0][4] == [
        (0, 8),
        (10, 20),
    ]


def scan_labels(text):
    return [label for _, label, _ in scan(text)[0]]


def test_rights_reserved_notice_near_license_is_not_proprietary():
    notice = "Copyright Example. All rights reserved."
    license_text = TEMPLATES["bsd"][0]
    short_gap = prose(Random(14), 98)
    long_gap = prose(Random(14), 101)
    assert scan_labels(f"{notice} {short_gap} {license_text} {short_gap} {notice}") == [
        "bsd"
    ]
    assert scan_labels(f"{notice} {long_gap} {license_text} {long_gap} {notice}") == [
        "proprietary",
        "bsd",
        "proprietary",
    ]
    assert scan_labels(f"{notice} {notice}") == ["proprietary"] * 2


def test_license_mention_is_not_treated_as_grant():
    assert (
        scan_labels("It is compatible with the GNU General Public License, Version 2.")
        == []
    )
    assert scan_labels(
        "It is published under the GNU Lesser General Public License."
    ) == ["lgpl"]


def test_mentions_match_brute_force_search(spark, tmp_path, odd_documents, sample):
    texts = [
        "MIT",
        "License",
        "MIT-License, mit_license; émit license, Apache\n\nLICENSE",
        "general public license",
    ]
    texts += [
        "of the " * 100_000 + "GNU General Public License",
        *(row["text"] for row in sample("documents")),
    ]
    rows = [*odd_documents, *enumerate(texts, 100)]
    expected = []
    for doc_id, text in rows:
        words = extract_words(text)
        mentions = [
            (i, label)
            for phrase, label in LICENSE_PHRASES.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [i for i, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    actual = queries.document_licenses(spark, write_documents(tmp_path, rows)).collect()
    assert sorted_rows(row[:6] for row in actual) == sorted_rows(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in actual
    )
    assert {(row.labels, row.score) for row in actual if (row.doc_id or 0) < 100} == {
        ("", 0.0)
    }


def test_drops_excluded_licenses_and_preserves_other_columns(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0."),
        (2, "CC BY 4.0"),
        (3, None),
        (4, "the Apache License"),
        (None, ""),
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS licenses", "2 AS row")
    filtered_df = drop_licensed(docs, ["cc-by-nc", "apache"])
    assert sorted_rows(filtered_df.collect()) == sorted_rows(
        (*row, 1, 2) for row in rows if row[0] not in (1, 4)
    )
    assert with_licenses(docs).filter("doc_id = 2").first().licenses[0].label == "cc-by"


def test_empty_table_and_no_rules(spark):
    assert with_licenses(documents(spark, [])).collect() == []
    assert scan("MIT License", LicenseRules({}, {})) == ([], 0.0)
