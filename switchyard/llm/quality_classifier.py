"""Document quality scores from a regularised quadratic discriminant.

Each text is described by a few transformed statistics.  Per class, Spark sums
the statistics and their products; from these come a mean and a covariance
shrunk towards the pooled one.  A document's score is the logistic of the
difference between the two log densities, each a Mahalanobis distance through
a Cholesky factor that is computed once.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.storage import materialise

UPPER = string.ascii_uppercase.encode()
DIGITS = string.digits.encode()
SYMBOLS = b"#*$%&|<>{}[]=_\\^~@+"
STOPS = b".,;:?"
# Statistic: its value in running prose.  Texts are measured as if this many words of prose followed them, so
# that a few words are not judged by chance shares.
TYPICAL = {
    "word_length": 5.5, "upper": 0.02, "digits": 0.002, "symbols": 0.0005, "stops": 0.02, "exclamations": 0.0005,
    "distinct_words": 0.75, "top_word": 0.06, "repeated_pairs": 0.03, "repeated_lines": 0.01, "short_words": 0.35,
    "plain_words": 0.87,
}
PROSE_WORDS, PROSE_LINES = 20, 2


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of ``text``, in the order of ``TYPICAL``: logarithms of
    shares of bytes, words or lines, moved by 0.002 to spread out small shares evenly."""
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    found = lambda characters: len(data) - len(data.translate(None, characters))
    counts = Counter(words)
    length = TYPICAL["word_length"] + 1
    of_bytes, of_words, of_lines = (len(data), PROSE_WORDS * length), (len(words), PROSE_WORDS), (len(lines), PROSE_LINES)
    measured = {
        "word_length": (sum(map(len, words)), of_words), "upper": (found(UPPER), of_bytes), "digits": (found(DIGITS), of_bytes),
        "symbols": (found(SYMBOLS), of_bytes), "stops": (found(STOPS), of_bytes), "exclamations": (found(b"!"), of_bytes),
        # A long text repeats words anyway: distinct words grow as a power of the length.
        "distinct_words": (len(counts) * max(1, len(words) / 100) ** 0.25, of_words),
        "top_word": (max(counts.values(), default=0), of_words),
        "repeated_pairs": (max(0, len(words) - 1 - len(set(zip(words, words[1:])))), of_words),
        "repeated_lines": (len(lines) - len(set(lines)), of_lines),
        "short_words": (sum(map((3).__ge__, map(len, words))), of_words), "plain_words": (sum(map(bytes.isalpha, words)), of_words),
    }
    return [math.log((part + TYPICAL[name] * prose) / (whole + prose) + 0.002)
            for name, (part, (whole, prose)) in measured.items()]


def document_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, x array<double>)`` for every row of ``docs``."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [statistics(value) for value in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(x, pa.list_(pa.float64()))], ["key", "x"])

    rows = docs.select(F.col(id).alias("key"), F.col(text).alias("value"))
    return (rows.mapInArrow(compute, f"key {rows.schema['key'].dataType.simpleString()}, x array<double>")
            .withColumnRenamed("key", id))


@dataclass
class QuadraticDiscriminant:
    """Per class (0, 1): log prior, mean and inverse Cholesky factor of the covariance."""

    log_prior: np.ndarray
    mean: np.ndarray
    whiten: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for prior, mean, whiten in zip(self.log_prior, self.mean, self.whiten):
            distance = (((x - mean) @ whiten.T) ** 2).sum(axis=1)
            density.append(prior - distance / 2 + np.log(np.diag(whiten)).sum())
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


@dataclass
class OneClass:
    """Stands in where the labels hold one class or none: every text gets the same score."""

    value: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.full(len(x), self.value)


def fit(examples: DataFrame, label: str = "label", shrinkage: float = 0.1) -> QuadraticDiscriminant | OneClass:
    """Fit on ``examples (x, label)`` with labels 0 and 1; other labels are ignored.

    Only class sums leave the cluster.  ``shrinkage`` is the weight of the
    pooled covariance in each class's own.  With examples of one class only,
    that class is the answer for every text; without any, 0.5 is.
    """
    d = len(TYPICAL)
    at = lambda i: F.col("x")[i]
    sums = [F.sum(at(i)).alias(f"s{i}") for i in range(d)]
    products = [F.sum(at(i) * at(j)).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1)]
    rows = {row[label]: row for row in examples.filter(F.col(label).isin(0, 1)).groupBy(label)
            .agg(F.count(F.lit(1)).alias("n"), *sums, *products).collect()}
    if set(rows) != {0, 1}:
        return OneClass(float(next(iter(rows), 0.5)))
    n = np.array([rows[k]["n"] for k in (0, 1)], float)
    mean = np.array([[rows[k][f"s{i}"] for i in range(d)] for k in (0, 1)]) / n[:, None]
    second = np.array([[[rows[k][f"p{max(i, j)}_{min(i, j)}"] for j in range(d)] for i in range(d)] for k in (0, 1)])
    own = second / n[:, None, None] - mean[:, :, None] * mean[:, None, :]
    pooled = (own * n[:, None, None]).sum(axis=0) / n.sum()
    floor = 1e-3 * np.diag(np.diag(pooled) + 1e-3)
    covariance = (1 - shrinkage) * own + shrinkage * pooled + floor
    whiten = np.array([np.linalg.inv(np.linalg.cholesky(c)) for c in covariance])
    return QuadraticDiscriminant(np.log(n / n.sum()), mean, whiten)


def training_rows(id: str = "doc_id") -> Column:
    """Whether a document may serve for training: two thirds, by a checksum of its id."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % 3 != 1


def quality_scores(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                   quality: str = "quality", examples: DataFrame | None = None) -> DataFrame:
    """``(id, held_out, score, predicted)`` for every row of ``docs``.

    ``labels (id, quality)`` teaches the classifier on ``examples`` (by default
    ``docs``), except for the third of the ids that is held out for measuring it.  ``score`` is the probability
    of quality 1; null and empty texts are scored by the same statistics.  A
    null id counts as held out; repeated rows each get a row.
    """
    x = materialise(document_statistics(docs, id, text), "document_statistics")
    known = labels.select(F.col(id), F.col(quality).alias("label")).filter(training_rows(id))
    model = fit((document_statistics(examples, id, text) if examples is not None else x).join(known, id))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(TYPICAL))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], ["key", "score"])

    rows = x.withColumnRenamed(id, "key")
    return (rows.mapInArrow(score, f"key {rows.schema['key'].dataType.simpleString()}, score double")
            .withColumnRenamed("key", id)
            .select(id, F.coalesce(~training_rows(id), F.lit(True)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
