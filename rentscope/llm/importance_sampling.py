"""Drawing documents that resemble a target collection (importance resampling).

A text's features are its words and pairs of neighbouring words, hashed into buckets. A bucket gains
what the target has more of than the corpus. A document's weight is the mean gain of its features,
and weights with Gumbel noise added, sorted, are a weighted draw without replacement.

Web texts repeat whole lines, such as menus and notices. As no word runs across a line end, the
corpus is counted line by line: each distinct line is split into features once and multiplied by its
occurrences, and the word pairs that stand across line ends are added separately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.sharding import numbered
from rentscope.llm.token_ids import bound_batches
from rentscope.llm.words import SEPARATORS
from rentscope.storage import TableStore

BUCKETS = 10_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words, as single characters.
_SEPARATING = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def _lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is; texts of ASCII alone take the fast way."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _pairs(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b))


def _features(words: Column) -> Column:
    """The words, then each two that stand side by side."""
    one_less = F.greatest(F.size(words) - 1, F.lit(0))
    return F.concat(words, _pairs(F.slice(words, F.lit(1), one_less), F.slice(words, F.lit(2), one_less)))


def _bucket(feature: Column, buckets: int) -> Column:
    return (F.crc32(feature.cast("binary")) % buckets).cast("int")


def _across_lines(lines: Column) -> Column:
    """The last word of each line that has words, joined with the first word of the next such line."""
    def first(line: Column) -> Column:
        return F.get(F.split(line, SEPARATORS, 2), F.lit(0))

    kept = F.filter(F.transform(lines, lambda line: F.btrim(line, F.lit(_SEPARATING))), lambda line: line != "")
    one_less = F.greatest(F.size(kept) - 1, F.lit(0))
    last_words = F.transform(F.slice(kept, F.lit(1), one_less), lambda line: F.reverse(first(F.reverse(line))))
    return _pairs(last_words, F.transform(F.slice(kept, F.lit(2), one_less), first))


def _summed(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns rows of features' buckets, each row so many times, into one row per bucket of a task."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            lists = batch.column("buckets")
            times = np.repeat(batch.column("times").to_numpy(), pc.list_value_length(lists).to_numpy())
            total += np.bincount(lists.flatten().to_numpy(), times, buckets).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    return add


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Features of column ``text`` per ``bucket``, as ``n``.

    A line that a third of all texts share is counted before the shuffle, so it costs a row per task."""
    split = texts.select(F.split(_lowered(F.col("text")), "\n").alias("lines"))
    lines = (split.select(F.explode("lines").alias("line")).filter("line != ''")
             .groupBy("line").agg(F.count(F.lit(1)).alias("times")).select("times", _words(F.col("line")).alias("words")))
    within = lines.select("times", _features(F.col("words")).alias("features"))
    across = split.filter(F.size("lines") > 1).select(
        F.lit(1).cast("long").alias("times"), _across_lines(F.col("lines")).alias("features"))
    counted = bound_batches(within.unionByName(across)).select(
        "times", F.transform("features", lambda f: _bucket(f, buckets)).alias("buckets"))
    return counted.mapInArrow(_summed(buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """What one feature of each bucket adds: 1000 times the log of its share in the target over that in ``docs``.

    Each bucket counts one feature more than it has. The list has ``buckets`` numbers whatever the
    size of the corpus."""
    def counted(texts: DataFrame, name: str) -> DataFrame:
        return bucket_counts(texts, buckets).withColumnRenamed("n", name)

    rows = {r.bucket: (r.s or 0, r.t or 0) for r in counted(docs, "s").join(counted(target, "t"), "bucket", "full").collect()}
    total, wanted = (sum(n[i] for n in rows.values()) for i in (0, 1))
    spark = docs.sparkSession
    counts = spark.createDataFrame([(b, *map(float, rows.get(b, (0, 0)))) for b in range(buckets)], "bucket int, s double, t double")
    ratio = (F.col("t") + 1) * (float(total) + buckets) / ((F.col("s") + 1) * (float(wanted) + buckets))
    return [r.gain for r in counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).orderBy("bucket").collect()]


def weigh(docs: DataFrame, gains: list[int], seed: int = 7) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` (mean gain, rounded down; 0 without words) and ``score``.

    The score adds noise that depends on ``seed`` and ``doc_id`` alone, so a repeated draw is the
    same. Columns that have these names are replaced."""
    table = F.expr(f"array({','.join(f'{g}L' for g in gains)})")
    docs = docs.drop("n_words", "n_features", "weight", "score").withColumn("_words", _words(_lowered(F.col("text"))))
    docs = docs.withColumn("_gains", F.transform(_features(F.col("_words")), lambda f: F.get(table, _bucket(f, len(gains)))))
    total = F.aggregate("_gains", F.lit(0).cast("long"), lambda a, b: a + b)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"), "n_features": F.size("_gains").cast("long"),
        "weight": F.when(F.size("_gains") > 0, F.floor(total / F.size("_gains"))).otherwise(0).cast("long"),
    }).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).drop("_words", "_gains")


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                      buckets: int = BUCKETS, store: TableStore | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features, weight, score and, if it is drawn, its ``rank`` from 1.

    ``percent`` of the rows with at least ``least_words`` words are drawn, highest score first, ties by
    smaller doc_id (null first). A null text has no words. Repeated rows take part as often as they
    occur. An empty ``docs`` gives no rows; with an empty ``target`` rare features weigh most."""
    store = store or TableStore.scratch(docs.sparkSession, "importance")
    gains = bucket_gains(docs, target, buckets)
    store.overwrite(weigh(docs.select("doc_id", "text"), gains, seed).drop("text"), "weights")
    rows = store.read("weights")
    long_enough = F.col("n_words") >= least_words
    ordered, n = numbered(rows.filter(long_enough).withColumn("_falling", -F.col("score")), ["_falling", "doc_id"], store)
    drawn = F.when(F.col("row_number") < n * percent // 100, F.col("row_number") + 1)
    return (ordered.withColumn("rank", drawn).drop("row_number", "_falling")
            .unionByName(rows.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))))


def drawn_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``sample`` (from ``importance_sample``) draws, with all their columns."""
    return docs.join(sample.filter("rank IS NOT NULL").select("doc_id").distinct(), "doc_id", "left_semi")
