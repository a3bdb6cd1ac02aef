"""Helpers for generating synthetic text and test tables."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from parcelreach.workspace import create_local_df

SYLLABLES = "ba ce di fo gu ha ji ké lo mu nä pe qui ro su ti va wo xe zy".split()


def prose(rng: Random, words: int) -> str:
    """Generate random sentences with the given total number of synthetic words."""
    parts, is_sentence_start = [], True
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def documents(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def write_table(folder, name: str, **columns) -> str:
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")
    return str(folder)


def write_documents(folder, rows) -> str:
    texts = [text for _, text in rows]
    return write_table(
        folder,
        "documents",
        doc_id=pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        text=pa.array(texts, pa.string()),
        lang=pa.array(
            [("en", "de", None)[i % 3] for i in range(len(rows))], pa.string()
        ),
        source=pa.array(
            [("big", "big", "small", None)[i % 4] for i in range(len(rows))],
            pa.string(),
        ),
        n_chars=pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    )


def sorted_rows(rows):
    """Return rows as a sorted list of tuples, for comparing tables that may contain nulls and duplicates."""
    return sorted(map(tuple, rows), key=repr)


def components(n_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
