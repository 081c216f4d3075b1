"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counting runs in Spark: each task sums the n-grams of its texts per language, and Spark adds the
tasks' sums up. The log-probability matrix (n-gram buckets x languages) has a fixed size and goes to
every task, which scores a batch of texts at a time with numpy.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.token_ids import bound_batches, by_slices, stretches

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = (2, 3)
_SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    """Each code point's lower-case letter; anything but a letter becomes a space."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            table[c] = ord(x.lower()[0])
    return table


def _ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each order the bucket of the n-gram at each character (-1: none), text bounds, and which texts have letters."""
    strings = pc.fill_null(texts, "").to_pylist()
    joined = " " + " ".join([*strings, "  "])  # each text owns the space before it
    chars = _letters()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    starts = np.cumsum([0, *(len(s) + 1 for s in strings)])
    real = chars != _SPACE
    grams = []
    for n in ORDERS:
        size = len(chars) - n + 1
        code = np.zeros(size, np.uint32)
        for k in range(n):
            code = code * np.uint32(0x01000193) + chars[k:k + size]
        code ^= code >> np.uint32(15)
        bucket = (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int32)
        # An n-gram begins at a letter, or at the space before one; it ends within its own text.
        keep = real[:size] | real[1:size + 1]
        if n > 2:
            keep &= real[1:size + 1]
        grams.append(np.where(keep, bucket, -1))
    has = np.add.reduceat(real, starts[:-1], dtype=np.int64) > 0 if strings else np.zeros(0, bool)
    return grams, starts, has


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket and of each language by itself."""

    languages: tuple[str, ...]
    log_grams: np.ndarray  # BUCKETS + 1 x languages; the last row is all 0
    log_prior: np.ndarray

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of each text's likeliest language (-1: no letters) and its probability."""
        if not len(texts) or not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts))
        grams, starts, has = _ngrams(texts)
        total = np.tile(self.log_prior, (len(texts), 1))
        for bucket in grams:
            for k in range(len(self.languages)):
                total[:, k] += np.add.reduceat(self.log_grams[:, k][bucket], starts[:-1], dtype=np.float64)
        best = total.argmax(axis=1)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return np.where(has, best, -1), np.where(has, 1 / odds.sum(axis=1), 0.0)


def fit_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from columns ``text`` and ``lang`` of all ``docs``; rows without either don't count.

    The result holds BUCKETS numbers for each language; over 1000 languages are refused, as the
    matrix goes to every task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in (b.slice(*at) for b in batches for at in stretches(b.column("text"))):
            langs = batch.column("lang").dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column("text").filter(pc.equal(langs.indices, k))
                grams, _, _ = _ngrams(own)
                counts = sums.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                for bucket in grams:
                    counts += np.bincount(bucket + 1, minlength=BUCKETS + 1)
                texts[lang] = texts.get(lang, 0) + len(own)
        for lang, counts in sums.items():
            counts[0] = texts[lang]  # bucket -1 carries the number of texts
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(used), pa.string()), pa.array(used - 1, pa.int32()), pa.array(counts[used])],
                ["lang", "bucket", "n"])

    rows = (bound_batches(docs).select("text", "lang").filter("text IS NOT NULL AND lang IS NOT NULL")
            .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts")))
    learned = sorted(rows.limit(1001).collect())
    if len(learned) > 1000:
        raise ValueError("over 1000 languages")
    table = np.full((BUCKETS + 1, len(learned)), smoothing)
    for k, (_, buckets, counts) in enumerate(learned):
        table[np.array(buckets), k] += counts
    texts = table[-1].copy()
    grams = np.log(table[:-1] / table[:-1].sum(axis=0))
    return LanguageModel(tuple(r.lang for r in learned), np.vstack([grams, np.zeros(len(learned))]).astype(np.float32),
                         np.log(texts / texts.sum()) if len(learned) else texts)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability.

    A null text, or one without letters, is ``und`` with score 0. Existing columns of these names
    are replaced; every other column and row is kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names = pa.array([*shared.value.languages, UNDETERMINED])
        best, score = shared.value.scores(texts)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(score)], ["lang", "score"])

    found = F.arrow_udf(by_slices(predict), "lang string, score double")(F.col("text"))
    return (bound_batches(docs).withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found"))
