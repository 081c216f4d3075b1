"""Quality classifier from trusted good texts and unlabelled ones (positive-unlabelled learning).

No text needs to be marked as bad. Unlabelled texts are a mixture of good and bad in an unknown
proportion, the class prior, which is estimated first. The classifier minimises the non-negative
unbiased risk: the risk on bad texts is that on unlabelled ones less the good ones' share, held at
zero or above. With squared loss and a linear score, this risk depends on the rows only through
first and second moments, so Spark sums those over every row, and fitting needs a few small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.text_statistics import text_statistics
from rentscope.llm.token_ids import bound_batches, by_slices
from rentscope.storage import TableStore

#: Each share of a text enters as v / (v + scale) for these scales, which tell small shares apart
#: and let large ones count about alike.
SCALES = (0.01, 0.1, 0.5)
_BINS = 200


def features(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text; the first one is always 1."""
    s = text_statistics(texts)
    words, chars = s["n_words"] + 1.0, s["word_chars"] + 5.0
    shares = [s["n_symbols"] / chars, s["n_upper"] / chars, s["n_marks"] / chars, s["n_digits"] / chars,
              s["n_dup_lines"] / (s["n_lines"] + 1.0), s["n_repeat_words"] / words, s["n_doubled_words"] / words,
              1 - s["n_distinct_words"] / words]
    columns = [np.ones(len(texts))] + [v / (v + scale) for v in shares for scale in SCALES]
    columns += [1 / np.sqrt(words), np.log1p(s["n_words"]) / 10, np.minimum(s["word_chars"] / words, 30) / 10]
    return np.column_stack(columns).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely each row of features is a good text, 0 to 1.

        The linear score's sign is the verdict. Texts with few words stay close to 0, so the score is
        steepened before it becomes a probability."""
        return 1 / (1 + np.exp(-6 * (rows @ self.weights)))


def text_features(text: Column) -> Column:
    """The features of a text column as an array of floats."""
    def compute(texts: pa.Array) -> pa.Array:
        rows = features(texts)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    return F.arrow_udf(by_slices(compute), "array<float>")(text)


def training_rows(docs: DataFrame, labels: DataFrame, store: TableStore | None = None) -> DataFrame:
    """``docs`` with ``features`` in place of the text, and ``positive``: labelled as good quality.

    A document is positive when all its labels (doc_id, quality) are 1; null labels don't count. The
    rows are stored once, so that fitting and scoring don't read the texts again."""
    store = store or TableStore.scratch(docs.sparkSession, "quality")
    good = (labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("_least"))
            .filter("_least = 1").select("doc_id", F.lit(True).alias("positive")))
    rows = bound_batches(docs).drop("features", "positive").withColumn("features", text_features(F.col("text"))).drop("text")
    store.overwrite(rows.join(good, "doc_id", "left").fillna(False, ["positive"]), "features")
    return store.read("features")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.float32)


def score_features(column: Column, model: QualityModel) -> Column:
    """The score (0 to 1) of a column made by ``text_features``."""
    def compute(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(rows)).astype(np.float64))

    compute.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(compute, "double")(column)


def _summed(rows: DataFrame, numbers) -> np.ndarray:
    """The sum over all ``rows`` (features, positive) of the array that ``numbers`` makes of a batch."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = numbers(_matrix(batch.column("features")).astype(np.float64),
                               batch.column("positive").to_numpy(zero_copy_only=False))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = rows.select("features", "positive").mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value"))
    return np.array([value for _, value in sorted(sums.collect())])  # its length depends on the features only


def _moments(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
    good = x[positive]
    return np.concatenate([(x.T @ x).ravel(), (good.T @ good).ravel()])


def estimate_prior(rows: DataFrame, weights: np.ndarray, least_share: float = 0.3) -> float:
    """Share of good texts among all ``rows``, from where the good ones are purest.

    Above a score that bad texts don't reach, all rows are to the positives as the prior is to 1, and
    above any other score there are more. So the prior is the smallest such ratio, over the scores
    that at least ``least_share`` of the positives reach."""
    def histogram(x: np.ndarray, positive: np.ndarray) -> np.ndarray:
        at = np.clip(((x @ weights + 1) / 2 * _BINS).astype(np.int64), 0, _BINS - 1)
        return np.concatenate([np.bincount(at, minlength=_BINS), np.bincount(at[positive], minlength=_BINS)]).astype(float)

    counts = _summed(rows, histogram).reshape(2, _BINS)
    above = counts[:, ::-1].cumsum(axis=1) / counts.sum(axis=1, keepdims=True)
    enough = above[1] >= least_share
    return float(np.clip((above[0][enough] / above[1][enough]).min(), 0.01, 0.99))


def fit_quality_model(rows: DataFrame, prior: float | None = None, ridge: float = 1e-4, steps: int = 500) -> QualityModel:
    """Fit on ``features`` and the boolean ``positive`` (trusted good text) of all ``rows``.

    Rows that aren't positive are unlabelled. Without positives every text scores 0.5. ``prior`` is
    estimated when it isn't given."""
    sums = _summed(rows, _moments)
    d = int(round((len(sums) / 2) ** 0.5)) if len(sums) else 1
    if not len(sums) or sums[d * d] == 0:
        return QualityModel(np.zeros(d), 0.5 if prior is None else prior)
    # The first feature is 1: its products hold the counts and the first moments.
    all_rows, good = sums[:d * d].reshape(d, d), sums[d * d:].reshape(d, d)
    all_rows, good = all_rows / all_rows[0, 0], good / good[0, 0]
    damped = all_rows + ridge * np.eye(d)
    if prior is None:
        first = np.linalg.solve(damped, good[0] - 0.5 * all_rows[0])
        prior = estimate_prior(rows, first / max(1.0, np.abs(first).sum() / 4), 0.3)

    def bad_risk(w: np.ndarray) -> float:
        """Squared loss of calling unlabelled rows bad, less that of the good ones among them."""
        on_all = 1 + 2 * all_rows[0] @ w + w @ all_rows @ w
        return (on_all - prior * (1 + 2 * good[0] @ w + w @ good @ w)) / 4

    w = np.zeros(d)
    for _ in range(steps):
        of_bad = (all_rows[0] + all_rows @ w - prior * (good[0] + good @ w)) / 2
        if bad_risk(w) < 0:  # overfitted: climb back until the risk is one that rows can have
            w = w + 0.1 * np.linalg.solve(damped, of_bad)
            continue
        of_good = prior * (good @ w - good[0]) / 2
        w = w - 0.2 * np.linalg.solve(damped, of_good + of_bad + ridge * w)
    return QualityModel(w, prior)
