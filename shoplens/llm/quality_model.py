"""A quality classifier over document statistics: regularised quadratic discriminant analysis.

Each class of labelled documents gets a mean and a covariance of the transformed statistics. The
covariances are shrunk towards the pooled one, which keeps them invertible where a statistic never
varies within a class. A document's score is the probability of label 1 that follows from the two
Gaussian densities, computed from Mahalanobis distances with the Cholesky factors of the fit.

The moments are sums over all labelled documents, made by Spark; only those sums, whose size
depends on the number of statistics alone, reach the driver.

Defined results: a NULL text counts as empty and is scored like any other; labels that are NULL or
belong to no document are ignored; repeated rows count and are scored each on its own; if a class
has no labelled documents, every score is 0.5; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import computed_once, occurrences, words
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import load_table

# Weight of the pooled covariance in each class's own, and variance added to every statistic.
SHRINKAGE = 0.3
RIDGE = 1e-3
# Scores from here on predict label 1.
THRESHOLD = 0.3
# Documents with crc32(id) % FOLDS = 0 are held out.
FOLDS = 5


def text_statistics(text: Column) -> dict[str, Column]:
    """Shares and lengths of a text, on scales where prose is roughly normal."""
    w = words(text)
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x) != "")
    return {
        "n_chars": F.length(F.coalesce(text, F.lit(""))), "n_words": F.size(w),
        "n_distinct": F.size(F.array_distinct(w)), "n_lines": F.size(lines),
        "n_distinct_lines": F.size(F.array_distinct(lines)),
        "n_marks": occurrences(F.coalesce(text, F.lit("")), r"\p{S}#*%&@\\/"),
        "n_points": occurrences(F.coalesce(text, F.lit("")), "!?"),
        "n_capitals": occurrences(F.coalesce(text, F.lit("")), r"\p{Lu}"),
        "n_digits": occurrences(F.coalesce(text, F.lit("")), r"\p{Nd}"),
    }


# Each feature is a transformed statistic.
FEATURES = (
    "ln(1 + n_words)",
    "ln((1 + n_chars) / (1 + n_words))",
    "sqrt(n_marks / (1 + n_words))",
    "sqrt(n_points / (1 + n_words))",
    "sqrt(n_capitals / (1 + n_chars))",
    "sqrt(n_digits / (1 + n_chars))",
    # Longer texts repeat more of their words; the logarithm's ratio allows for that.
    "ln(1 + n_distinct) / ln(2 + n_words)",
    "sqrt(1 - n_distinct_lines / greatest(n_lines, 1))",
)


def document_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id as ``_id`` and the array ``x`` of features."""
    stats = text_statistics(F.col("_text"))
    counted = computed_once(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).withColumns(stats),
        ["_id"], list(stats))
    return counted.select("_id", F.array(*[F.expr(f"double({x})") for x in FEATURES]).alias("x"))


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log prior, mean and Cholesky factor of the shrunk covariance."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        density = []
        for prior, mean, factor in zip(self.log_priors, self.means, self.factors, strict=True):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_quality_model(labelled: DataFrame, shrinkage: float = SHRINKAGE,
                      ridge: float = RIDGE) -> QualityModel | None:
    """Fit on rows of features ``x`` and ``label`` (0 or 1); None if a class has no rows."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = labelled.groupBy("label").agg(
        F.count("*"), *[F.sum(F.col("x")[i]) for i in range(d)],
        *[F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs])
    rows = {r[0]: np.array(r[1:], float) for r in sums.collect()}
    if not {0, 1} <= set(rows):
        return None
    counts, means, spreads = [], [], []
    for label in (0, 1):
        n, total, products = rows[label][0], rows[label][1:d + 1], rows[label][d + 1:]
        second = np.zeros((d, d))
        for (i, j), value in zip(pairs, products, strict=True):
            second[i, j] = second[j, i] = value / n
        counts.append(n)
        means.append(total / n)
        spreads.append(second - np.outer(means[-1], means[-1]))
    counts = np.array(counts)
    pooled = np.tensordot(counts / counts.sum(), np.array(spreads), 1)
    shrunk = [(1 - shrinkage) * s + shrinkage * pooled + ridge * np.eye(d) for s in spreads]
    return QualityModel(np.log(counts / counts.sum()), np.array(means), np.linalg.cholesky(shrunk))


def score_documents(features: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add ``score`` to rows of features."""
    if model is None:
        return features.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x)) if len(x) else [], dtype=float)

    return features.withColumn("score", score("x"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """Learn from the labelled documents that aren't held out, then score every document.

    Returns the id, ``held_out``, ``score`` and ``predicted``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    features = document_features(docs, id_col).withColumn("held_out", held_out).checkpoint()
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    model = fit_quality_model(features.where(~F.col("held_out")).join(
        known.where("label in (0, 1)"), "_id"))
    return score_documents(features, model).select(
        F.col("_id").alias(id_col), "held_out", "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_quality_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents by the labels given for some."""
    return quality_scores(load_table(spark, input_dir, "documents"), load_table(spark, input_dir, "labels"))
