"""Detect license texts in documents, including reworded, rewrapped or partial copies.

Each document's words are streamed through a single suffix automaton built from all templates. Its matching statistics
give the long word spans shared with each template. Matches that occur in the same order in both are then chained.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import lengths_to_offsets
from parcelreach.llm.batches import (
    WorkerSingleton,
    unflatten_bytes,
    flatten_bytes,
    with_kernel_columns,
)
from parcelreach.llm.frames import utf8
from parcelreach.llm.license_texts import LICENSE_PHRASES, RESTRICTIVE_TERMS, TEMPLATES
from parcelreach.llm.suffix_automaton import SuffixAutomaton

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_LICENSE_SCHEMA = """
    n_words long,
    mentions array<struct<word: long, label: string>>,
    licenses array<struct<start: long, end: long, label: string, coverage: double,
                          covered: array<struct<start: long, end: long>>>>,
    license_score double"""


@dataclass(frozen=True)
class LicenseRules:
    """License detection settings. They are broadcast, and their size is independent of the corpus."""

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    phrases: Mapping[str, str] = field(default_factory=LICENSE_PHRASES.copy)
    # Minimum match length in words, unless the match covers a whole template.
    min_match: int = 4
    # Maximum gap in words between chained matches, in both the text and the template.
    max_gap: int = 20
    # Minimum fraction of a template's words that a chain must cover.
    min_coverage: float = 0.7
    # Templates of up to this many words require full coverage, since a partial match may be just the license name.
    statement_words: int = 12
    reservations: Sequence[str] = RESTRICTIVE_TERMS
    # A rights reservation within this many words of a license is treated as its copyright line and ignored.
    reservation_reach: int = 100


class TemplateMatch(NamedTuple):
    """A match of length ``words``, with exclusive word offsets ``end`` (text) and ``template_end`` (template)."""

    end: int
    template_end: int
    words: int


def with_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Add ``n_words``, ``mentions``, ``licenses`` and ``license_score``, replacing any columns with those names.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each mention has the
    zero-based ``word`` index where a phrase starts and its ``label``. Each license has ``start`` and exclusive ``end``
    code point offsets, a ``label``, the ``covered`` template word ranges and the fraction covered, ``coverage``.
    Overlapping licenses are resolved by highest covered words times coverage, then earliest position, then label.
    "All rights reserved" near a license is not reported separately. The score is the highest coverage of any template,
    even if it is below the threshold.

    Null or empty text has no words and scores 0. Every row, including duplicates, is scanned in full and independently.
    Empty input produces empty output.
    """
    if rules.min_match < 1:
        raise ValueError(f"A match needs at least one word, not {rules.min_match}.")
    scanner = WorkerSingleton(
        docs.sparkSession,
        lambda config: LicenseScanner(LicenseRules(**config)),
        vars(rules),
    )
    return with_kernel_columns(
        docs, lambda texts: scanner.get().scan(texts), _LICENSE_SCHEMA, utf8("text")
    )


def drop_licensed(
    docs: DataFrame, labels: Sequence[str], rules: LicenseRules = LicenseRules()
) -> DataFrame:
    """Filter out documents that contain or mention a license in ``labels``, preserving all input columns."""
    scanned_df = with_licenses(docs.select(F.struct("*").alias("row"), "text"), rules)
    detected_labels = F.concat("mentions.label", "licenses.label")
    return scanned_df.filter(
        ~F.arrays_overlap(detected_labels, F.lit(list(labels)).cast("array<string>"))
    ).select("row.*")


def read_templates(directory: str) -> dict[str, list[str]]:
    """Load templates from the LABEL.txt files in a local directory on the driver."""
    return {
        file.stem.lower(): [file.read_text("utf-8")]
        for file in sorted(Path(directory).glob("*.txt"))
    }


class LicenseScanner:
    """Per-worker scanner backed by a suffix automaton of the license templates and phrases."""

    def __init__(self, rules: LicenseRules):
        patterns = [
            (text, label) for label, texts in rules.templates.items() for text in texts
        ]
        self._rules = rules
        self._first_phrase = len(patterns)
        patterns += rules.phrases.items()
        self._labels = [label for _, label in patterns]
        words, word_offsets, _ = _split_words(
            *flatten_bytes(pa.array([text for text, _ in patterns], pa.string()))
        )
        encoded = words.dictionary_encode()
        self._vocabulary = encoded.dictionary
        tokens = encoded.indices.to_pylist()
        self._sequences = [tokens[start:end] for start, end in pairwise(word_offsets)]
        self._shortest = min(
            [rules.min_match, *filter(None, map(len, self._sequences))]
        )
        self._automaton = SuffixAutomaton(self._sequences, self._shortest)
        bigrams = {
            first << 32 | second
            for sequence in self._sequences
            for first, second in pairwise(sequence)
        }
        self._pairs = pa.array(sorted(bigrams), pa.int64())

    def scan(self, texts: pa.Array) -> list:
        """Compute the ``with_licenses`` output columns for a batch of texts."""
        data, byte_offsets = flatten_bytes(texts)
        words, word_offsets, byte_spans = _split_words(data, byte_offsets)
        tokens = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        mentions = [[] for _ in range(len(texts))]
        matches = defaultdict(lambda: defaultdict(list))
        for doc_idx, start, end in self._stretches(tokens, word_offsets):
            for pattern_idx, match in self._maximal_matches(
                tokens[start:end].tolist(), int(start - word_offsets[doc_idx])
            ):
                if pattern_idx < self._first_phrase:
                    matches[doc_idx][pattern_idx].append(match)
                elif match.words == len(self._sequences[pattern_idx]):
                    insort(
                        mentions[doc_idx],
                        (match.end - match.words, self._labels[pattern_idx]),
                    )

        licenses = [[] for _ in range(len(texts))]
        scores = np.zeros(len(texts))
        for doc_idx, matches_by_template in matches.items():
            detections, scores[doc_idx] = self._licenses(matches_by_template)
            # Convert byte offsets to code point offsets by subtracting the preceding UTF-8 continuation bytes.
            continuations = np.flatnonzero(
                data[byte_offsets[doc_idx] : byte_offsets[doc_idx + 1]] >> 6 == 2
            )
            for start_word, end_word, *details in detections:
                span = (
                    byte_spans[
                        word_offsets[doc_idx] + np.array([start_word, end_word - 1]),
                        [0, 1],
                    ]
                    - byte_offsets[doc_idx]
                )
                licenses[doc_idx].append(
                    (*(span - np.searchsorted(continuations, span)).tolist(), *details)
                )
        return [np.diff(word_offsets), mentions, licenses, scores]

    def _stretches(
        self, tokens: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (document index, start, end) for each candidate span to scan.

        Spans are split at bigrams that occur in no template or phrase, since no match can cross them.
        """
        is_boundary = np.ones(len(tokens) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(
            tokens[:-1] << 32 | tokens[1:], self._pairs
        ).to_numpy(zero_copy_only=False)
        is_boundary[word_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        candidates = np.flatnonzero(
            (np.diff(boundaries) >= self._shortest) & (tokens[boundaries[:-1]] >= 0)
        )
        doc_indices = np.searchsorted(word_offsets, boundaries[candidates], "right") - 1
        return zip(
            doc_indices.tolist(),
            boundaries[candidates].tolist(),
            boundaries[candidates + 1].tolist(),
        )

    def _maximal_matches(
        self, tokens: list[int], span_offset: int
    ) -> Iterator[tuple[int, TemplateMatch]]:
        """Yield (pattern index, match) for each maximal match of sufficient length, ordered by end offset."""
        for end, (state, length) in enumerate(
            self._automaton.matching_statistics(tokens), 1
        ):
            for (pattern_idx, template_end), match_length in self._automaton.matches(
                state, length
            ).items():
                template = self._sequences[pattern_idx]
                can_extend = (
                    end < len(tokens)
                    and template_end < len(template)
                    and tokens[end] == template[template_end]
                )
                if not can_extend and match_length >= min(
                    self._rules.min_match, len(template)
                ):
                    yield pattern_idx, TemplateMatch(
                        span_offset + end, template_end, match_length
                    )

    def _licenses(
        self, matches_by_template: Mapping[int, list[TemplateMatch]]
    ) -> tuple[list[tuple], float]:
        """Return one document's licenses, ordered by word range, and its license score."""
        candidates, score = [], 0.0
        for template_idx, matches in matches_by_template.items():
            template_length = len(self._sequences[template_idx])
            min_coverage = (
                1
                if template_length <= self._rules.statement_words
                else self._rules.min_coverage
            )
            for chain in chain_matches(matches, self._rules.max_gap):
                covered = _covered_ranges(chain)
                covered_words = sum(end - start for start, end in covered)
                coverage = covered_words / template_length
                score = max(score, coverage)
                if coverage >= min_coverage:
                    start_word = min(match.end - match.words for match in chain)
                    candidates.append(
                        (
                            -covered_words * coverage,
                            (
                                start_word,
                                chain[-1].end,
                                self._labels[template_idx],
                                coverage,
                                covered,
                            ),
                        )
                    )
        selected = []
        for _, candidate in sorted(candidates):
            insert_idx = bisect_left(selected, candidate)
            if all(
                other[1] <= candidate[0] or candidate[1] <= other[0]
                for other in selected[max(insert_idx - 1, 0) : insert_idx + 1]
            ):
                selected.insert(insert_idx, candidate)
        return list(self._without_copyright_lines(selected)), score

    def _without_copyright_lines(self, detections: list[tuple]) -> Iterator[tuple]:
        restrictive_labels = self._rules.reservations
        max_distance = self._rules.reservation_reach
        grants = [
            (end, start)
            for start, end, label, *_ in detections
            if label not in restrictive_labels
        ]
        for start, end, label, *details in detections:
            grant_idx = bisect_left(grants, (start - max_distance,))
            if (
                label not in restrictive_labels
                or grant_idx == len(grants)
                or grants[grant_idx][1] > end + max_distance
            ):
                yield start, end, label, *details


def chain_matches(
    matches: Sequence[TemplateMatch], max_gap: int
) -> Iterator[list[TemplateMatch]]:
    """Split one template's matches into chains that advance in both text and template, highest score first.

    ``matches`` must be sorted by end offset.
    """
    ends = [match.end for match in matches]
    scores = []
    predecessors = []
    for match in matches:
        best_score, predecessor = match.words, None
        for i in range(
            bisect_left(ends, match.end - match.words - max_gap),
            bisect_left(ends, match.end),
        ):
            template_delta = match.template_end - matches[i].template_end
            extended_score = scores[i] + min(
                match.words, template_delta, match.end - ends[i]
            )
            if (
                0 < template_delta <= match.words + max_gap
                and extended_score > best_score
            ):
                best_score, predecessor = extended_score, i
        scores.append(best_score)
        predecessors.append(predecessor)
    unassigned = set(range(len(matches)))
    for i in sorted(unassigned, key=lambda i: (-scores[i], i)):
        chain = []
        while i in unassigned:
            unassigned.remove(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def _covered_ranges(chain: Sequence[TemplateMatch]) -> list[tuple[int, int]]:
    ranges = []
    for start, end in sorted(
        (match.template_end - match.words, match.template_end) for match in chain
    ):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(ranges[-1][1], end)
        else:
            ranges.append((start, end))
    return ranges


def _split_words(
    data: np.ndarray, byte_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize concatenated texts, returning lowercased words, per-text word offsets and per-word byte spans."""
    is_word_byte = _IS_WORD_BYTE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = unflatten_bytes(
        _LOWERCASE_TABLE[data[is_word_byte]], lengths_to_offsets(ends - starts)
    )
    return words, np.searchsorted(starts, byte_offsets), np.column_stack([starts, ends])
