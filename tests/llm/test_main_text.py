"""The pages in these tests are synthetic, with layouts written independently of the labeller's training layouts."""

import re
from html import unescape
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from parcelreach.llm import main_text, queries
from parcelreach.llm.bilstm import BiLstm
from parcelreach.llm.html_blocks import extract_leaf_blocks
from parcelreach.workspace import create_local_df
from tests.llm.corpus import prose, write_table

# Placeholders: TITLE and PARAGRAPHS are article content; FEW, SOME and MANY are boilerplate; LINKS is a list of links.
LAYOUTS = {
    "semantic": """<header><h1><a href=/>FEW</a></h1><p>SOME</p><nav>LINKS</nav></header><main><article><h1>TITLE</h1>
        PARAGRAPHS<aside>SOME</aside>PARAGRAPHS<footer>FEW</footer></article><section id="comments"><h2>FEW</h2>
        <article><p>MANY</p></article><article><p>MANY</p></article></section></main><footer><p>SOME</p></footer>""",
    "named": """<div id="cookie-bar">SOME <button>FEW</button></div><div class="mainMenu">LINKS</div><div id="wrap">
        <div class="post-body"><h1>TITLE</h1>PARAGRAPHS<div class="ad-slot"><p>SOME</p></div>PARAGRAPHS</div>
        <div class="sidebar"><p>MANY</p>LINKS</div><div class="comment"><div class="content"><p>MANY</p></div></div>
        </div><form><p>SOME</p><input></form><div class="site-footer">SOME</div>""",
    "anonymous": """<div class="k1">LINKS</div><div class="k2"><p>SOME</p></div><div class="k3"><div class="k4">
        <h1>TITLE</h1>PARAGRAPHS PARAGRAPHS</div><div class="k5"><h3>FEW</h3><div class="k6"><b>FEW</b><p>MANY</p></div>
        <div class="k6"><b>FEW</b><p>MANY</p></div></div></div><div class="k7">SOME</div>""",
    "table": """<table><tr><td colspan=2><a href=/>FEW</a><tr><td>LINKS<td><h1>TITLE</h1>PARAGRAPHS PARAGRAPHS
        <td><b>FEW</b>LINKS<tr><td colspan=2><small>&copy; SOME</small></table>""",
    "nested": """<header>LINKS</header><article><header><h1>TITLE</h1></header>PARAGRAPHS<div class=share>FEW</div>
        PARAGRAPHS<section class=comments><p>MANY<p>MANY</section></article><div class=cookie-banner><p>MANY</div>""",
    "bare": "<nav>LINKS</nav><h1>TITLE</h1>PARAGRAPHS PARAGRAPHS<footer>SOME</footer>",
}
# Layouts in which a single article paragraph (LONE) has its own wrapper element.
WRAPPED_LAYOUTS = {
    "in a division": "<article><h1>TITLE</h1><p>LONE</p><div><p>LONE</p></div><p>LONE</p></article>",
    "in a section": """<nav>LINKS</nav><article><h1>TITLE</h1>PARAGRAPHS<section><h2>TITLE</h2><p>LONE</p></section>
        PARAGRAPHS</article><footer>SOME</footer>""",
}


def render_layout(layout, rng):
    """Fill in the layout's placeholders and return the page HTML and the article's text blocks."""
    article_blocks = []

    def add_article_block(num_words):
        article_blocks.append(" ".join((text := prose(rng, num_words)).split()))
        return text

    generators = {
        "TITLE": lambda: add_article_block(6),
        "LONE": lambda: add_article_block(60),
        "PARAGRAPHS": lambda: "".join(
            f"<p>{add_article_block(rng.randint(2, 90))}</p>"
            for _ in range(rng.randint(1, 5))
        ),
        "LINKS": lambda: "<ul>"
        + "".join(f"<li><a href='/{i}'>{prose(rng, 2)}</a>" for i in range(5))
        + "</ul>",
        "FEW": lambda: prose(rng, 2),
        "SOME": lambda: prose(rng, 14),
        "MANY": lambda: prose(rng, rng.randint(20, 90)),
    }
    body = re.sub("|".join(generators), lambda match: generators[match[0]](), layout)
    return (
        f"<html><head><title>x</title></head><body>{body}</body></html>",
        article_blocks,
    )


def extract_article_text(html):
    parts = re.split(
        r"</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
    )
    return "\n\n".join(
        filter(
            None,
            (" ".join(unescape(re.sub("<.*?>", "", part)).split()) for part in parts),
        )
    )


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return main_text.fit_labeller(spark.read.parquet(f"{sample_dir}/pages.parquet"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_accuracy_on_unseen_layouts(labeller, layout):
    pages, articles = zip(
        *(render_layout(LAYOUTS[layout], Random(seed)) for seed in range(100))
    )
    extracted = main_text.extract_main_texts(pages, labeller)
    assert (
        np.mean(
            [text == "\n\n".join(article) for text, article in zip(extracted, articles)]
        )
        >= 0.9
    )


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_preserves_wrapped_paragraphs_regardless_of_training_set(
    spark, sample_root, tables
):
    model = main_text.fit_labeller(
        spark.read.parquet(f"{sample_root}/{tables}/pages.parquet")
    )
    for layout in WRAPPED_LAYOUTS.values():
        pages, articles = zip(
            *(render_layout(layout, Random(seed)) for seed in range(200))
        )
        extracted = main_text.extract_main_texts(pages, model)
        assert (
            np.mean(
                [
                    text == "\n\n".join(article)
                    for text, article in zip(extracted, articles)
                ]
            )
            >= 0.99
        )


def test_extracts_exact_article_from_held_out_pages(spark, sample_root, labeller):
    pages = main_text.with_main_text(
        spark.read.parquet(f"{sample_root}/sf0.01/pages.parquet"), labeller
    ).collect()
    assert [page.text for page in pages] == [
        extract_article_text(page.html) for page in pages
    ]


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [" ".join(prose(Random(seed), 30).split()) for seed in range(5000)]
    long_page = f"<nav><a>Home</a></nav><article><p>{'<p>'.join(paragraphs)}</article>"
    rows = [
        (None, ""),
        ("", ""),
        ("<script>x</script>", ""),
        (long_page, "\n\n".join(paragraphs)),
    ]
    rows += [
        ("<div>" * 5000 + f"<article><p>{paragraphs[0]}", paragraphs[0]),
        (paragraphs[1], paragraphs[1]),
    ] * 2
    pages = (
        create_local_df(spark, rows, "html string, result string")
        .selectExpr("*", "1 AS text")
        .coalesce(2)
    )
    assert [
        page.text for page in main_text.with_main_text(pages, labeller).collect()
    ] == [row[1] for row in rows]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a &amp;\n\t b&#33;&nbsp;<b>c</b>d<br>e<p>&lt;p&gt; &amp;lt;",
            ["a & b! cd e", "<p> &lt;"],
        ),
        (
            '<script>t="</p>"</script><!-- <p>x --><style>p{}</style><P title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<div>a<div hidden><p>b</div>c<span style='display: none'>d</span><select><option>e</select>",
            ["a", "c"],
        ),
        (
            "</div></p><ul><li>a<li>b<ul><li>c</ul>d</ul><svg/>e<!-- open",
            ["a", "b", "c", "d", "e"],
        ),
        ("<p>a<template><p>b</template><svg><path/></svg>c<img alt='x", ["ac"]),
        pytest.param(
            f"a&#{'9' * 5000};b",
            ["a\N{REPLACEMENT CHARACTER}b"],
            id="endless reference",
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)] == blocks


def test_long_training_page_is_not_truncated():
    page = (
        "<nav><a>Home</a></nav><article>"
        + "<p>Some words here.</p>" * 300
        + "</article>"
    )
    vectors, labels = next(main_text._iter_training_examples([page], 0))
    assert len(vectors) == 301 and labels.tolist() == [0] + [1] * 300


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(4, embedding=5, hidden=3)
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    features = rng.normal(size=(9, 4))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.integers(2, size=9)

    def perturb_and_compute_loss(name, delta):
        network.weights[name] += delta
        return np.logaddexp(
            0, network.log_odds(features, lengths) * (1 - 2 * labels)
        ).mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        delta = rng.normal(size=gradient.shape) * 1e-7
        assert perturb_and_compute_loss(name, delta) - perturb_and_compute_loss(
            name, -delta
        ) == pytest.approx(np.sum(gradient * delta), rel=1e-3)


def test_empty_table(spark, tmp_path):
    empty_column = pa.array([], pa.string())
    data_dir = write_table(
        tmp_path,
        "pages",
        page_id=pa.array([], pa.int64()),
        url=empty_column,
        html=empty_column,
    )
    texts = queries.page_texts(spark, data_dir)
    assert (
        texts.columns == ["page_id", "url", "text", "n_chars"] and texts.collect() == []
    )
