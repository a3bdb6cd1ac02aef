"""Main text extraction from web pages using a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). A
bidirectional LSTM processes a page's leaf blocks in order, so each block is classified in the context of the full page.
"""

from collections.abc import Iterator, Sequence
from copy import deepcopy
from functools import partial
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelreach.kernels.arrays import lengths_to_offsets
from parcelreach.llm.batches import as_matrix, with_kernel_columns
from parcelreach.llm.bilstm import BiLstm
from parcelreach.llm.block_features import NUM_FEATURES, extract_block_features
from parcelreach.llm.frames import hash_sample, utf8
from parcelreach.llm.html_blocks import Block, extract_leaf_blocks
from parcelreach.llm.page_layouts import generate_synthetic_page

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 200_000

# Training uses parameter averaging: in each round, every task trains a model replica on its own synthetic pages.
_ROUNDS = 4
_TASKS = 4
_STEPS_PER_ROUND = 200
_PRACTICE_PAGES = 400
_PEAK_LEARNING_RATE = 0.015
# Fallback text for synthetic pages when the corpus sample has too few words.
_FILLER_WORDS = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit. Sed do eiusmod tempor.".split()
    * 20
)


def fit_labeller(
    pages_df: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    max_page_bytes: int = SAMPLE_PAGE_BYTES,
) -> BiLstm:
    """Train a labeller on up to ``sample_size`` pages of at most ``max_page_bytes``, sampled by ``page_id`` hash.

    Sampled pages whose markup identifies the article are used as training examples, without truncation. Words from all
    sampled pages are also used to generate synthetic pages with random layouts.
    """
    spark = pages_df.sparkSession
    labeller = BiLstm(NUM_FEATURES)
    html_within_limit = F.when(F.length(utf8("html")) <= max_page_bytes, utf8("html"))
    sample = hash_sample(
        pages_df.select("page_id", html_within_limit.alias("html")),
        "page_id",
        sample_size,
    ).toArrow()
    sample_bc = spark.sparkContext.broadcast(
        [html.decode(errors="replace") for html in sample["html"].to_pylist() if html]
    )

    def train_partition(
        learning_rates: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            replica = deepcopy(labeller)
            replica.fit(
                *zip(
                    *_iter_training_examples(
                        sample_bc.value[task_id % _TASKS :: _TASKS], task_id
                    )
                ),
                learning_rates,
            )
            yield pa.record_batch({"weights": [replica.flat_weights()]})

    lr_schedule = _PEAK_LEARNING_RATE * np.minimum(
        1, np.linspace(2, 0, _ROUNDS * _STEPS_PER_ROUND)
    )
    for round_idx, learning_rates in enumerate(np.split(lr_schedule, _ROUNDS)):
        tasks_df = spark.range(
            round_idx * _TASKS, (round_idx + 1) * _TASKS, numPartitions=_TASKS
        )
        replicas = tasks_df.mapInArrow(
            partial(train_partition, learning_rates), "weights array<float>"
        ).toArrow()
        labeller.load(as_matrix(replicas["weights"]).mean(axis=0))
    return labeller


def with_main_text(pages_df: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add a ``text`` column with the article blocks of ``html``, in page order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null pages, empty
    pages and pages without an article produce an empty string. Each row is processed independently and in full, even if
    it is long or malformed. An existing ``text`` column is replaced, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> list:
        return [
            extract_main_texts(
                [html.decode(errors="replace") for html in htmls.to_pylist()], labeller
            )
        ]

    return with_kernel_columns(pages_df, extract_batch, "text string", utf8("html"))


def extract_main_texts(htmls: Sequence[str], labeller: BiLstm) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    block_counts = np.array([len(page) for page in pages])
    is_article = (
        labeller.log_odds(extract_block_features(pages), block_counts) > 0
    ).tolist()
    return [
        "\n\n".join([block.text for block in compress(page, is_article[start:end])])
        for page, (start, end) in zip(
            pages, pairwise(lengths_to_offsets(block_counts).tolist())
        )
    ]


def _iter_training_examples(
    htmls: Sequence[str], task_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield block features and labels for pages labelled by their markup, then synthetic pages seeded by ``task_id``."""
    pages = [extract_leaf_blocks(html) for html in htmls]
    words = max(
        [word for page in pages for block in page for word in block.text.split()],
        _FILLER_WORDS,
        key=len,
    )
    labelled = [
        (page, labels) for page in pages if (labels := _labels_from_markup(page))
    ]
    synthetic = (
        generate_synthetic_page(words, task_id * _PRACTICE_PAGES + i)
        for i in range(_PRACTICE_PAGES)
    )
    return (
        (extract_block_features([page]), np.array(labels, np.float32))
        for page, labels in chain(labelled, synthetic)
    )


def _labels_from_markup(page: list[Block]) -> list[float] | None:
    """Derive block labels from markup, or return None unless the page has exactly one non-boilerplate ``article``.

    Ambiguous blocks, such as links and boilerplate inside the article, are labelled NaN.
    """
    content_elements = [
        block.element for block in page if block.element.furniture is None
    ]
    articles = {
        element.container
        for element in content_elements
        if element.container.tag == "article"
    }
    if len(articles) != 1:
        return None

    def label_block(block: Block) -> float:
        element = ancestor = block.element
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        if (
            ancestor in articles
            and not element.furniture
            and 2 * block.linked < len(block.text)
        ):
            return 1.0
        return (
            np.nan if element.is_within("article") or element.is_within("h1") else 0.0
        )

    return list(map(label_block, page))
