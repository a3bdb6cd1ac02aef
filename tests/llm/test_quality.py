"""The low-quality texts in these tests are synthetic."""

from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parcelreach.llm import quality, queries
from parcelreach.workspace import create_local_df
from tests.llm.corpus import prose, sorted_rows, write_documents, write_table

NEUTRAL_CLASSIFIER = quality.TextClassifier(
    np.zeros(0), np.zeros(0), np.zeros(0), base_rate=0.5
)


def score_quality(spark, rows):
    scored_df = create_local_df(
        spark, rows, "host string, path string, text_log_odds double"
    )
    scored_df = scored_df.selectExpr("*", "1 AS site", "2 AS good", "3 AS keep")
    site_cols = (F.col("host"), F.col("path"))
    return quality.with_quality(
        scored_df,
        quality.compute_site_posteriors(scored_df, *site_cols),
        NEUTRAL_CLASSIFIER,
        *site_cols,
    ).collect()


def write_labels(data_dir, rows):
    ids, labels = ([row[i] for row in rows] for i in range(2))
    write_table(
        data_dir,
        "labels",
        doc_id=pa.array(ids, pa.int64()),
        quality=pa.array(labels, pa.int32()),
    )


@pytest.mark.parametrize("wrong", ["false", "doc_id % 13 = 1"])
def test_accuracy_on_held_out_labels(spark, sample_root, wrong):
    docs, labels = (
        spark.read.parquet(f"{sample_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 3 > 0").withColumn(
        "quality", F.expr(f"if({wrong}, 1 - quality, quality)")
    )
    filtered_df = quality.drop_low_quality(
        docs, quality.fit_classifier(docs, train_labels), *queries.document_site()
    )
    retained_ids = {row.doc_id for row in filtered_df.select("doc_id").collect()}
    held_out = labels.filter("doc_id % 3 = 0").collect()
    assert filtered_df.columns == docs.columns
    assert (
        np.mean([(row.doc_id in retained_ids) == row.quality for row in held_out])
        > 0.95
    )


def test_ambiguous_documents_use_site_prior_and_sparse_sites_shrink_to_parent(spark):
    rows = []
    positive_rates = {
        ("good", "a"): 0.95,
        ("good", "b"): 0.75,
        ("bad", "a"): 0.05,
        ("bad", "b"): 0.25,
        (None, None): 0.5,
    }
    for site, rate in positive_rates.items():
        rows += [(*site, 12.0 if i < 300 * rate else -12.0) for i in range(300)] + [
            (*site, 0.0)
        ]
    rows += [
        ("good", "rare", -12.0),
        ("good", "rare", 0.0),
        ("new", "a", 0.0),
        ("bad", "a", None),
    ]
    scored_rows = score_quality(spark, rows)
    ambiguous_scores = {
        (row.host, row.path): row.quality
        for row in scored_rows
        if row.text_log_odds == 0
    }
    assert [ambiguous_scores[site] for site in positive_rates] == pytest.approx(
        list(positive_rates.values()), abs=0.02
    )
    assert 0.5 < ambiguous_scores["good", "rare"] < 0.85 and ambiguous_scores[
        "new", "a"
    ] == pytest.approx(0.5, abs=0.03)
    assert all(
        row.keep == ((row.text_log_odds or 0) > 0)
        for row in scored_rows
        if row.text_log_odds != 0
    )
    assert {(row.site, row.good) for row in scored_rows} == {(1, 2)} and len(
        scored_rows
    ) == len(rows)


def test_scores_match_closed_form_for_equal_sized_sites(spark):
    num_hosts = 12
    num_paths = 4
    num_docs = 30
    rng = np.random.default_rng(6)
    log_odds = sum(
        rng.normal(size=shape)
        for shape in (
            (num_hosts, 1, 1),
            (num_hosts, num_paths, 1),
            (num_hosts, num_paths, num_docs),
        )
    )
    p = 1 / (1 + np.exp(-log_odds))
    path_mean_var = p.mean(axis=2).var(axis=1, ddof=1).mean()
    path_var = path_mean_var - p.var(axis=2, ddof=1).mean() / num_docs
    host_var = p.mean(axis=(1, 2)).var(ddof=1) - path_mean_var / num_paths
    mean = (p.sum() + 0.5) / (p.size + 1)
    host_concentration = mean * (1 - mean) / host_var - 1
    path_concentration = (mean * (1 - mean) - host_var) / path_var - 1
    host_rate = (p.sum(axis=(1, 2), keepdims=True) + host_concentration * mean) / (
        num_paths * num_docs + host_concentration
    )
    prior = (p.sum(axis=2, keepdims=True) - p + path_concentration * host_rate) / (
        num_docs - 1 + path_concentration
    )
    expected = prior * p / (prior * p + (1 - prior) * (1 - p))
    scored_rows = score_quality(
        spark,
        [
            (str(host), str(path), logit)
            for (host, path, _), logit in np.ndenumerate(log_odds)
        ],
    )
    assert {row.text_log_odds: row.quality for row in scored_rows} == pytest.approx(
        dict(zip(log_odds.flat, expected.flat))
    )


def test_sites_differing_only_by_sampling_noise_get_similar_priors(spark):
    rng = Random(12)
    rows = [
        (str(i % 40), str(i % 7), 12.0 if rng.random() < 0.8 else -12.0)
        for i in range(3000)
    ]
    assert np.ptp([row.site_prior for row in score_quality(spark, rows)]) < 0.1


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (3, 1), (999, 0)]]
)
def test_rejects_only_blank_texts_without_negative_examples(
    spark, tmp_path, odd_documents, labels
):
    write_labels(tmp_path, labels)
    result_df = queries.document_quality(
        spark, write_documents(tmp_path, odd_documents)
    ).select("doc_id", "keep")
    assert sorted_rows(result_df.collect()) == sorted_rows(
        (i, bool((text or "").strip())) for i, text in odd_documents
    )


@pytest.mark.parametrize("section_words", [1, 40, 15_000])
@pytest.mark.parametrize("ending", [" ", "\n", "\r", "\r\n\n"])
def test_statistics_cover_full_text_at_any_length(section_words, ending):
    text = (prose(Random(15), section_words) + ending).encode() * 3
    words, lines = text.split(), text.splitlines()
    smoothed_word_count = len(words) + 10
    expected = [
        np.log1p(len(words)),
        np.log((len(text) + 60) / smoothed_word_count),
        np.log((len(text) + 600) / (len(lines) + 3)),
        (max(Counter(words).values()) - 1) / smoothed_word_count,
        np.log(len(set(words)) + 10) / np.log(smoothed_word_count),
        (len(words) - 1 - len(set(pairwise(words)))) / smoothed_word_count,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / len(text),
    ]
    assert list(quality._text_statistics(text)[:7]) == pytest.approx(expected)


def test_parses_host_and_path_from_urls(spark):
    urls = [
        ("https://WWW.Example.org/news/1.html?x=/y/",),
        ("http://example.org/top",),
        ("no url",),
        (None,),
    ]
    sites = (
        create_local_df(spark, urls, "url string")
        .select(*quality.parse_host_and_path(F.col("url")))
        .collect()
    )
    assert list(map(tuple, sites)) == [
        ("example.org", "news"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_empty_table(spark, tmp_path):
    write_labels(tmp_path, [(1, 1)])
    assert (
        queries.document_quality(spark, write_documents(tmp_path, [])).collect() == []
    )
