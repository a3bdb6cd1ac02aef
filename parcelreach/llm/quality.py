"""Document quality scoring from text features and site-level priors, using hierarchical empirical Bayes.

A small classifier scores the text of each document. The document's host and path supply the prior: the proportion of
good documents there, shrunk from path to host to corpus, with stronger shrinkage for smaller groups. The variance
between sites is itself estimated from the corpus, as in Efron and Morris, "Data Analysis Using Stein's Estimator and
Its Generalizations" (1975).
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelreach.llm.batches import iter_text_blocks, with_kernel_columns
from parcelreach.llm.frames import hash_sample, unique_column_name, utf8
from parcelreach.workspace import snapshot

MAX_TRAINING_LABELS = 10_000

_KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.95, 0.98)
_RIDGE_PENALTY = 1.0
_EM_ITERATIONS = 60
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    re.sub("[.,]", "", string.punctuation),
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 7
_LINE_RE = re.compile(rb"[^\r\n]+")
# Bounds on the strength of a parent level's prior, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on piecewise linear functions of text statistics."""

    knots: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    # The class prior (proportion of good documents) that the log-odds assume.
    base_rate: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip(
            _design_matrix(features, self.knots, self.scales) @ self.weights, -30, 30
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_TRAINING_LABELS
) -> TextClassifier:
    """Fit a classifier on at most ``max_labels`` documents with a ``quality`` of 0 or 1, sampled by ``doc_id`` hash.

    Labels may be noisy, so their error rate is fitted too. Null labels and ids are ignored, and duplicate labels are
    averaged. Without examples of both classes, every text gets the same slightly positive log-odds.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    sample = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("good")),
        "doc_id",
        max_labels,
    )
    train = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    train = with_kernel_columns(
        train,
        lambda texts: [_feature_matrix(texts).tolist()],
        "features array<double>",
        utf8("text"),
    )
    train = (
        train.groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    if len(train["good"].unique()) < 2:
        zero_weights = np.zeros((len(_KNOT_QUANTILES) + 1) * _NUM_FEATURES)
        return TextClassifier(
            np.zeros((len(_KNOT_QUANTILES), _NUM_FEATURES)),
            np.ones(_NUM_FEATURES),
            np.append(zero_weights, 1),
            0.5,
        )

    features = np.array(train["features"].to_pylist())
    knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
    scales = np.maximum(features.std(axis=0), 0.01)
    design = _design_matrix(features, knots, scales)
    weights = _fit_with_label_noise(design, train["good"].to_numpy())
    return TextClassifier(
        knots,
        scales,
        weights,
        float((_sigmoid(design @ weights).sum() + 1) / (len(design) + 2)),
    )


def with_text_log_odds(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Add ``text_log_odds``, the classifier's log-odds that ``text`` is good, or null for a text without words."""

    def kernel(texts: pa.Array) -> list:
        features = _feature_matrix(texts)
        return [pa.array(classifier.log_odds(features), mask=features[:, 0] == 0)]

    return with_kernel_columns(docs, kernel, "text_log_odds double", utf8("text"))


def compute_site_posteriors(scored: DataFrame, host: Column, path: Column) -> DataFrame:
    """Compute the Beta(``good``, ``bad``) quality posterior and the count of scored ``docs`` for each ``site``.

    A site is a host and path pair. Each document adds its predicted probability to the count of good documents. A null
    host or path is grouped like any other value.
    """
    probs = scored.select(
        _site_key(host, path).alias("site"),
        F.expr("1 / (1 + exp(-text_log_odds)) AS p"),
    )
    agg_exprs = (
        F.count("*").alias("docs"),
        F.sum("p").alias("total"),
        F.expr("sum(p * p) AS squares"),
    )
    path_stats = snapshot(probs.filter("p IS NOT NULL").groupBy("site").agg(*agg_exprs))
    path_stats = path_stats.withColumn("parent", F.struct("site.host"))
    host_stats = snapshot(
        path_stats.groupBy("parent").agg(
            F.count("*").alias("paths"),
            *(
                F.sum(name).alias(f"host_{name}")
                for name in ("docs", "total", "squares")
            ),
            F.expr("sum(total * total / docs) AS path_fit"),
            F.expr("sum(pow(docs, 2)) AS path_weight"),
        )
    )
    corpus_mean, host_strength, path_strength = _estimate_prior_strengths(host_stats)
    host_mean = (F.col("host_total") + host_strength * corpus_mean) / (
        F.col("host_docs") + host_strength
    )
    return snapshot(
        path_stats.join(host_stats, "parent").select(
            "site",
            "docs",
            (F.col("total") + path_strength * host_mean).alias("good"),
            (F.col("docs") - F.col("total") + path_strength * (1 - host_mean)).alias(
                "bad"
            ),
        )
    )


def with_quality(
    scored: DataFrame,
    sites: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``site_prior``, the posterior ``quality`` given the document's text score, and a ``keep`` flag.

    The prior is the leave-one-out posterior of the document's path. A text without words has quality 0 and is never
    kept. Ids are ignored, so every row is scored, including duplicates. Existing columns with these three names are
    overwritten, and empty input gives empty output.
    """
    site_col, good_col, bad_col = (
        unique_column_name(scored, name) for name in ("site", "good", "bad")
    )
    posteriors = sites.select("site", "good", "bad").toDF(site_col, good_col, bad_col)
    df = scored.withColumn(site_col, _site_key(host, path)).join(
        posteriors, site_col, "left"
    )
    prob_sql = "1 / (1 + exp(-text_log_odds))"
    prior_sql = f"coalesce(({good_col} - {prob_sql}) / ({good_col} + {bad_col} - 1), {good_col} / ({good_col} + {bad_col}), {classifier.base_rate}D)"
    df = df.withColumn(
        "site_prior", F.expr(f"least(greatest({prior_sql}, 1e-9), 1 - 1e-9)")
    ).drop(site_col, good_col, bad_col)
    likelihood_ratio = (
        F.exp("text_log_odds") * (1 - classifier.base_rate) / classifier.base_rate
    )
    odds = likelihood_ratio * F.expr("site_prior / (1 - site_prior)")
    df = df.withColumn("quality", F.coalesce(odds / (1 + odds), F.lit(0.0)))
    return df.withColumn("keep", F.col("quality") > threshold)


def drop_low_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return the rows of ``docs`` that ``with_quality`` keeps, preserving all input columns regardless of name.

    Rows are materialised with their scores while the site priors are computed. This avoids both scoring a text twice
    and shuffling it to join its score back.
    """
    wrapped = docs.select(
        F.struct("*").alias("row"), "text", host.alias("host"), path.alias("path")
    )
    scored = snapshot(with_text_log_odds(wrapped, classifier).drop("text"))
    host = F.col("host")
    path = F.col("path")
    flagged = with_quality(
        scored, compute_site_posteriors(scored, host, path), classifier, host, path
    )
    return flagged.filter("keep").select("row.*")


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lower-cased host without ``www.`` and its first directory. Both are null for a malformed URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _site_key(host: Column, path: Column) -> Column:
    return F.struct(
        host.cast("string").alias("host"), path.cast("string").alias("path")
    )


def _estimate_prior_strengths(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus-wide proportion of good documents and the host and path prior strengths, as pseudo-counts.

    The between-host and between-path variances are method-of-moments estimates from an unbalanced nested ANOVA.
    """
    sum_terms = {
        "docs": "host_docs",
        "hosts": "1",
        "paths": "paths",
        "total": "host_total",
        "squares": "host_squares",
        "path_fit": "path_fit",
        "host_fit": "host_total * host_total / host_docs",
        "path_weight": "path_weight",
        "host_weight": "pow(host_docs, 2)",
        "nested_weight": "path_weight / host_docs",
    }
    sums = host_stats.selectExpr(
        *(f"double(sum({term})) AS {name}" for name, term in sum_terms.items())
    ).first()
    if not sums.docs:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0.0) / weight if weight > 1e-6 else 0.0

    within_var = estimate_variance(sums.squares - sums.path_fit, sums.docs - sums.paths)
    path_var = estimate_variance(
        sums.path_fit - sums.host_fit - (sums.paths - sums.hosts) * within_var,
        sums.docs - sums.nested_weight,
    )
    explained = (sums.hosts - 1) * within_var + (
        sums.nested_weight - sums.path_weight / sums.docs
    ) * path_var
    host_var = estimate_variance(
        sums.host_fit - sums.total**2 / sums.docs - explained,
        sums.docs - sums.host_weight / sums.docs,
    )
    mean = (sums.total + 0.5) / (sums.docs + 1)

    def estimate_strength(bernoulli_var: float, between_var: float) -> float:
        return min(
            max(bernoulli_var / max(between_var, 1e-18) - 1, _WEAKEST_PRIOR),
            _STRONGEST_PRIOR,
        )

    return (
        mean,
        estimate_strength(mean * (1 - mean), host_var),
        estimate_strength(mean * (1 - mean) - host_var, path_var),
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_text_statistics(text) for text in texts.to_pylist()])


def _text_statistics(text: bytes) -> Sequence[float]:
    """Compute whole-text features that are largely independent of language and length.

    The first feature is 0 only if the text has no words.
    """
    word_ids = _encode_word_ids(text)
    if not len(word_ids):
        return [0.0] * _NUM_FEATURES
    word_counts = np.bincount(word_ids)
    smoothed_total = len(word_ids) + 10
    bigrams = np.sort(word_ids[:-1] * len(word_counts) + word_ids[1:])
    newline_bytes = text.count(b"\n") + text.count(b"\r")
    num_lines = (
        newline_bytes - text.count(b"\r\n") + (not text.endswith((b"\n", b"\r")))
    )
    distinct_lines = {line[0] for line in _LINE_RE.finditer(text)}
    return [
        math.log1p(len(word_ids)),
        math.log((len(text) + 60) / smoothed_total),
        math.log((len(text) + 600) / (num_lines + 3)),
        (word_counts.max() - 1) / smoothed_total,
        math.log(len(word_counts) + 10) / math.log(smoothed_total),
        np.count_nonzero(bigrams[1:] == bigrams[:-1]) / smoothed_total,
        (len(text) - newline_bytes - sum(map(len, distinct_lines))) / len(text),
        *(
            (len(text) - len(text.translate(None, chars.encode()))) / (len(text) + 20)
            for chars in _CHARACTER_CLASSES
        ),
    ]


def _encode_word_ids(text: bytes) -> np.ndarray:
    """Dictionary-encode the words of ``text`` as integer ids. For long texts, only distinct words stay in memory."""
    vocab = defaultdict(count().__next__)
    return np.fromiter(
        map(
            vocab.__getitem__,
            chain.from_iterable(map(bytes.split, iter_text_blocks(text))),
        ),
        np.int64,
    )


def _design_matrix(
    features: np.ndarray, knots: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Build the design matrix from centred features, hinge terms facing away from the median, and an intercept."""
    median_idx = len(knots) // 2
    hinges = [
        np.maximum((features - knot) * (1 if i >= median_idx else -1), 0)
        for i, knot in enumerate(knots)
    ]
    return np.hstack(
        [
            *(term / scales for term in (features - knots[median_idx], *hinges)),
            np.ones((len(features), 1)),
        ]
    )


def _fit_with_label_noise(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit weights by expectation maximisation: estimate true labels from the noisy ones, then take a Newton step."""
    weights = np.zeros(design.shape[1])
    flip_rate = 0.02
    for _ in range(_EM_ITERATIONS):
        prob = np.clip(_sigmoid(design @ weights), 1e-9, 1 - 1e-9)
        prob_given_pos = (
            prob * (1 - flip_rate) / (prob * (1 - flip_rate) + (1 - prob) * flip_rate)
        )
        prob_given_neg = (
            prob * flip_rate / (prob * flip_rate + (1 - prob) * (1 - flip_rate))
        )
        soft_labels = labels * prob_given_pos + (1 - labels) * prob_given_neg
        flip_rate = np.clip(
            np.mean(labels * (1 - prob_given_pos) + (1 - labels) * prob_given_neg),
            1e-3,
            0.2,
        )
        hessian = (design.T * (prob * (1 - prob))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, design.T @ (soft_labels - prob) - _RIDGE_PENALTY * weights
        )
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
