"""Fixtures for small test corpora with edge cases. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import prose


@pytest.fixture(scope="session")
def odd_documents():
    """Return (ID, text) pairs covering nulls, blanks, duplicate texts, rows and IDs, and one very long text."""
    rng = Random(1)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(40)]
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "Two words",
        "ÉCOLE école\xa0x \N{EM SPACE} y 😀\0z",
        "it's 12,5.\r\n\n  ok  ",
    ]
    rows = list(
        enumerate([*texts, *edge_cases, texts[0], texts[1].upper(), prose(rng, 70_000)])
    )
    return [
        *rows,
        rows[2],
        (3, prose(rng, 90)),
        (None, texts[4]),
        (None, prose(rng, 50)),
    ]


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
