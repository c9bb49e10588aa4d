"""A document quality classifier with per-site priors estimated by hierarchical empirical Bayes.

A logistic regression on text features provides the evidence, as a log-likelihood ratio. The prior is the rate of good
documents under the same path, shrunk towards the host's rate, which is in turn shrunk towards the corpus rate. The
shrinkage at each level is estimated from its between-group variance. A site with few documents therefore gets the
global prior, while one with many can decide borderline cases. Site statistics are aggregated over all documents.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    try_parse_url,
    xxhash64,
)

from tickloom.llm.batches import (
    Words,
    split_batches_by_bytes,
    get_bytes_and_offsets,
    row_sums,
    splitmix64,
)
from tickloom.llm.steps import (
    hint_no_broadcast,
    broadcast_or_salted_join,
    stored,
    text_or_empty,
)
from tickloom.workspace import broadcast_if_small

#: The model's input features. None of them depends on a vocabulary.
FEATURES = (
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_breaks",
    "stuttered_words",
    "repeated_pairs",
    "non_words",
    "short_words",
    "log_word_length",
    "log_words",
)

_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_CHAR_CLASSES = (string.ascii_uppercase, string.digits, _PUNCTUATION, _SYMBOLS, "\n")
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _CHAR_CLASSES]
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
#: Pseudocounts of plain words and bytes that smooth the ratio features, so that very short texts give weak evidence.
_PADDING_WORDS, _PADDING_BYTES = 8, 48
_SLICE_BYTES = 1 << 20
_MAX_PRIOR_STRENGTH = 1e9


class DocumentFields(NamedTuple):
    """Column names of a document table. Use `parse_url_site` to derive the host and path from a URL."""

    id: str = "doc_id"
    text: str = "text"
    host: str = "host"
    path: str = "path"


def parse_url_site(url: Column) -> dict[str, Column]:
    """Extract a URL's ``host`` (without ``www.``) and first ``path`` segment, for use with `DataFrame.withColumns`."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return {
        "host": host,
        "path": regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1),
    }


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    fields: DocumentFields = DocumentFields(),
    label_col: str = "quality",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Return each row's id, ``evidence``, ``host_prior``, ``path_prior``, posterior ``quality`` and ``kept`` flag.

    ``labels`` assigns a label between 0 and 1 to a subset of the ids. The text model is fitted on a hash-based sample
    of at most ``max_training_rows`` labelled rows. Each document contributes its label, or the model's probability if
    it has none, to the site rates, but is left out of its own prior. It is kept if its quality is at least
    ``threshold``.

    A text that is null or has no words gets quality 0 and null evidence and priors, and is excluded from all
    statistics. Null hosts and paths are treated as ordinary values. Null labels and labels of null ids are ignored,
    and multiple labels for one id are averaged; if the labels do not vary, the evidence is zero. Duplicate rows are
    all counted. Other columns are ignored, and empty input gives an empty result.
    """
    scored = _score_documents(docs, labels, fields, label_col, max_training_rows)
    is_kept = (col("quality") >= threshold).alias("kept")
    return scored.select(
        col("id").alias(fields.id),
        "evidence",
        "host_prior",
        "path_prior",
        "quality",
        is_kept,
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    fields: DocumentFields = DocumentFields(),
    label_col: str = "quality",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Return the rows that `classify_quality` marks as kept, with all their original columns."""
    scored = _score_documents(docs, labels, fields, label_col, max_training_rows)
    rejected = hint_no_broadcast(
        stored(
            scored.filter(col("quality") < threshold).select("id", "content").distinct()
        )
    )
    join_condition = docs[fields.id].eqNullSafe(rejected["id"]) & (
        _content_hash(docs, fields) == rejected["content"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `FEATURES` per text, and the word count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_ratios = (
        histograms @ _BYTE_CLASS_MASKS.T / (np.diff(offsets)[:, None] + _PADDING_BYTES)
    )

    words = Words.of(texts, fold_case=True)
    n_words = np.diff(words.offsets)
    hashes = words.hashes()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][n_words > 0]] = 0
    # Pack the text index into the high bits so that a single sort groups equal bigrams within each text.
    text_index = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    bigrams = np.sort((text_index << 40) | ((splitmix64(prev_hashes) + hashes) >> 24))
    flags = (
        hashes == prev_hashes,
        np.diff(bigrams, prepend=~bigrams[:1]) == 0,
        _IS_PUNCTUATION[words.data[words.starts]]
        & _IS_PUNCTUATION[words.data[words.starts + words.lengths // 2]],
        words.lengths <= 3,
    )
    word_ratios = [
        row_sums(flag, words.offsets) / (n_words + _PADDING_WORDS) for flag in flags
    ]
    mean_word_length = (row_sums(words.lengths, words.offsets) + _PADDING_BYTES) / (
        n_words + _PADDING_WORDS
    )
    return (
        np.column_stack(
            [byte_ratios, *word_ratios, np.log(mean_word_length), np.log1p(n_words)]
        ),
        n_words,
    )


def fit_evidence(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return the weights and intercept of the log-likelihood ratio.

    The ratio is the predicted log odds minus the log odds of the training sample.
    """
    if not len(labels) or labels.min() == labels.max():
        return np.zeros(features.shape[1]), 0.0
    # Floor the standard deviation so that a feature that is nearly constant in the sample cannot dominate elsewhere.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.05)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    coefficients = np.zeros(design.shape[1])
    sample_log_odds = _log_odds(labels)
    for _ in range(100):
        predicted = (1 + np.tanh((design @ coefficients + sample_log_odds) / 2)) / 2
        hessian = design.T @ (
            design * (predicted * (1 - predicted))[:, None]
        ) + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, design.T @ (labels - predicted) - ridge * coefficients
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    weights = coefficients[:-1] / std
    return weights, float(coefficients[-1] - weights @ mean)


def _log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _content_hash(docs: DataFrame, fields: DocumentFields) -> Column:
    """Hash the text, host and path to distinguish rows that share an id."""
    return xxhash64(
        text_or_empty(docs, fields.text),
        docs[fields.host],
        docs[fields.host].isNull(),
        docs[fields.path],
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
        features, n_words = extract_text_features(batch["text"])
        passthrough = batch.drop_columns("text")
        columns = [
            *passthrough.columns,
            pa.array(n_words > 0),
            *map(pa.array, features.T.astype(np.float32, order="C")),
        ]
        yield pa.record_batch(
            columns, [*passthrough.column_names, "has_words", *FEATURES]
        )


def _score_documents(
    docs: DataFrame,
    labels: DataFrame,
    fields: DocumentFields,
    label_col: str,
    max_training_rows: int,
) -> DataFrame:
    key_columns = [
        docs[getattr(fields, name)].alias(name) for name in ("id", "host", "path")
    ]
    texts = docs.select(
        *key_columns,
        _content_hash(docs, fields).alias("content"),
        text_or_empty(docs, fields.text).alias("text"),
    )
    feature_fields = ["has_words boolean", *(f"{name} float" for name in FEATURES)]
    schema = ", ".join([texts.drop("text").schema.toDDL(), *feature_fields])
    label = labels[label_col].cast("double")
    mean_labels = (
        labels.filter(label.between(0, 1))
        .groupBy(labels[fields.id].alias("id"))
        .agg(avg(label).alias("label"))
    )
    rows = stored(
        texts.mapInArrow(_featurize_batches, schema).join(
            broadcast_if_small(stored(mean_labels)), "id", "left"
        )
    )

    nonempty_docs = rows.filter("has_words")
    sample = _sample_training_rows(
        nonempty_docs.filter(col("label").isNotNull()), max_training_rows
    )
    weights, intercept = fit_evidence(sample[:, 1:], sample[:, 0])
    evidence = sum(
        (col(name) * float(weight) for name, weight in zip(FEATURES, weights)),
        lit(intercept),
    )
    outcome = coalesce("label", _sigmoid(col("evidence") + _log_odds(sample[:, 0])))
    scored = _with_priors(
        nonempty_docs.withColumn("evidence", evidence)
        .withColumn("outcome", outcome)
        .drop(*FEATURES)
    )
    quality = _sigmoid(
        col("evidence") + log(col("path_prior") / (1 - col("path_prior")))
    )
    empty_docs = rows.filter("not has_words").select(
        "id", "content", lit(0.0).alias("quality")
    )
    return scored.withColumn("quality", quality).unionByName(
        empty_docs, allowMissingColumns=True
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _sample_training_rows(labelled: DataFrame, max_rows: int) -> np.ndarray:
    """Collect the label and features of the rows with the smallest hashes, prefiltering to limit the rows fetched."""
    uniform_hash = shiftrightunsigned(xxhash64("id", "content"), 11) / 2.0**53
    prefiltered = labelled.filter(uniform_hash * labelled.count() <= 2 * max_rows)
    sample = (
        prefiltered.orderBy(uniform_hash)
        .limit(max_rows)
        .select("label", *FEATURES)
        .toArrow()
    )
    return np.column_stack(
        [column.to_numpy().astype(float) for column in sample.columns]
    )


def _with_priors(rows: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean rates of each row's host and path."""
    outcome, n, good, host_n, host_good = map(
        col, ("outcome", "n", "good", "host_n", "host_good")
    )
    aggregations = (
        count("*").alias("n"),
        F.sum(outcome).alias("good"),
        F.sum(outcome**2).alias("squares"),
    )
    path_stats = stored(rows.groupBy("host", "path").agg(*aggregations))
    host_stats = stored(
        path_stats.groupBy("host").agg(
            F.sum(n).alias("host_n"),
            F.sum(good).alias("host_good"),
            count("*").alias("n_paths"),
            F.sum(col("squares") - good**2 / n).alias("within_paths"),
            (F.sum(good**2 / n) - F.sum(good) ** 2 / F.sum(n)).alias("between_paths"),
            F.sum(n**2).alias("squared_sizes"),
        )
    )
    global_rate, host_strength, path_strength = _estimate_hyperparameters(host_stats)
    site_stats = stored(
        broadcast_or_salted_join(path_stats, host_stats, ["host"], "n_paths").select(
            "host", "path", n, good, host_n, host_good
        )
    )
    host_prior = (host_good - outcome + host_strength * global_rate) / (
        host_n - 1 + host_strength
    )
    path_prior = (good - outcome + path_strength * col("host_prior")) / (
        n - 1 + path_strength
    )
    with_host_prior = broadcast_or_salted_join(
        rows, site_stats, ["host", "path"], "n"
    ).withColumn("host_prior", host_prior)
    return with_host_prior.withColumn(
        "path_prior", least(greatest(path_prior, lit(1e-9)), lit(1 - 1e-9))
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global rate and the host and path prior strengths, expressed as document pseudocounts.

    Each strength is the within-path variance divided by the variance component of its level. The variances are
    method-of-moments estimates from a nested ANOVA.
    """
    host_n = col("host_n")
    host_good = col("host_good")
    totals = host_stats.agg(
        count("*").alias("n_hosts"),
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.sum(host_good**2 / host_n).alias("host_squares"),
        F.sum(host_n**2).alias("squared_host_sizes"),
        F.sum(col("squared_sizes") / host_n).alias("typical_sizes"),
    ).first()
    if not totals.n_hosts:
        return 0.5, _MAX_PRIOR_STRENGTH, _MAX_PRIOR_STRENGTH
    n = totals.host_n

    def estimate_variance(excess_sum_squares: float, weight: float) -> float:
        return max(0.0, excess_sum_squares / weight) if weight > 1e-6 else 0.0

    within_var = estimate_variance(totals.within_paths, n - totals.n_paths)
    path_var = estimate_variance(
        totals.between_paths - (totals.n_paths - totals.n_hosts) * within_var,
        n - totals.typical_sizes,
    )
    explained = (totals.n_hosts - 1) * within_var + (
        totals.typical_sizes - totals.squared_sizes / n
    ) * path_var
    host_var = estimate_variance(
        totals.host_squares - totals.host_good**2 / n - explained,
        n - totals.squared_host_sizes / n,
    )
    strengths = (
        max(1.0, within_var / level_var) if level_var > 1e-9 else _MAX_PRIOR_STRENGTH
        for level_var in (host_var, path_var)
    )
    return (totals.host_good + 1) / (n + 2), *strengths
