"""Quality rules: texts whose surface statistics lie far from those of their language and source.

The centre and spread of a group come from a minimum-covariance-determinant fit: the covariance of
the half of its rows that lie closest together, so that junk in a group doesn't widen what counts
as usual there. Each concentration step keeps the rows nearest to the last centre and estimates anew,
which never raises the determinant. All groups take a step in the same Spark job, as sums per group.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.text_statistics import NAMES, text_statistics
from rentscope.llm.token_ids import by_slices
from rentscope.storage import TableStore

#: Shares of a text, shrunk for short ones so that a single odd word doesn't mark them.
_SHRINK = 20.0
DIMENSIONS = 5
#: Least variance of each share: differences below its root are never unusual.
FLOOR = 0.002


def statistics(text: Column) -> Column:
    """The counts of ``text_statistics`` as a struct."""
    def compute(texts: pa.Array) -> pa.Array:
        found = text_statistics(texts)
        return pa.StructArray.from_arrays([pa.array(found[name]) for name in NAMES], list(NAMES))

    return F.arrow_udf(by_slices(compute), ", ".join(f"{name} long" for name in NAMES))(text)


def _vector(s: str) -> list[Column]:
    """The transformed statistics: five shares, with square roots where small values matter most."""
    words = F.col(f"{s}.n_words") + _SHRINK
    return [F.sqrt(F.col(f"{s}.n_symbols") / (F.col(f"{s}.word_chars") + 5 * _SHRINK)),
            F.col(f"{s}.n_upper") / (F.col(f"{s}.word_chars") + 5 * _SHRINK),
            F.col(f"{s}.n_repeat_words") / words,
            F.col(f"{s}.n_dup_lines") / (F.col(f"{s}.n_lines") + 5.0),
            F.log((F.col(f"{s}.word_chars") + 5 * _SHRINK) / words) / 3]


def chi_square(share: float, degrees: int) -> float:
    """The value that ``share`` of a chi-square distribution lies below (Wilson and Hilferty)."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(share) * part**0.5) ** 3


_X = [f"_x{i}" for i in range(DIMENSIONS)]
_PAIRS = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per group: its moments become a centre and an inverse covariance."""
    for batch in batches:
        rows = batch.to_pylist()
        inverse = []
        for row in rows:
            mean = np.array(row["center"])
            cov = np.diag(np.full(DIMENSIONS, FLOOR))
            for (i, j), moment in zip(_PAIRS, row["moments"], strict=True):
                cov[i, j] += moment - mean[i] * mean[j]
                cov[j, i] = cov[i, j]
            inverse.append(np.linalg.inv(cov).ravel().tolist())
        yield pa.RecordBatch.from_arrays([batch.column("_group"), batch.column("center"), pa.array(inverse, pa.list_(pa.float64()))],
                                         ["_group", "center", "inverse"])


def _fitted(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each ``_group`` of ``rows``."""
    moments = rows.groupBy("_group").agg(
        F.array(*(F.avg(x) for x in _X)).alias("center"),
        F.array(*(F.avg(F.col(_X[i]) * F.col(_X[j])) for i, j in _PAIRS)).alias("moments"))
    return moments.mapInArrow(_invert, "_group string, center array<double>, inverse array<double>")


def _distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """``rows`` with ``_d``, the squared Mahalanobis distance from their group's centre."""
    apart = [F.col(x) - F.get("center", F.lit(i)) for i, x in enumerate(_X)]
    terms = [apart[i] * apart[j] * F.get("inverse", F.lit(i * DIMENSIONS + j)) * (1 if i == j else 2) for i, j in _PAIRS]
    return rows.join(fits, "_group").withColumn("_d", sum(terms[1:], terms[0])).drop("center", "inverse")


def flag_outliers(docs: DataFrame, by: tuple[str, ...] = ("lang", "source"), half: float = 0.6, steps: int = 4,
                  least_rows: int = 200, confidence: float = 0.99999, store: TableStore | None = None) -> DataFrame:
    """``docs`` without its text, with the struct ``statistics``, ``distance`` and ``outlier``.

    ``half`` is the share of a group's rows that the fit rests on; it takes ``steps`` steps, at least 1. A group with fewer than
    ``least_rows`` is judged by the fit of all rows that share its first column of ``by``, and if they
    are still few, by that of all rows; null is a value like any other. Null and empty texts have all counts 0. ``distance`` is in
    units at which ``confidence`` of ordinary rows stay under 1; above it a row is an outlier. Every
    row gives one row, and columns with the names of results are replaced."""
    store = store or TableStore.scratch(docs.sparkSession, "quality-rules")
    rest = F.struct(*(c for c in docs.columns if c not in ("text", "statistics", "distance", "outlier")))
    key = lambda names: F.to_json(F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("\u0000")).alias(c) for c in names)))
    rows = docs.select(rest.alias("_rest"), key(by).alias("_fine"), key(by[:1]).alias("_coarse"), statistics(F.col("text")).alias("statistics"))
    store.overwrite(rows.withColumns(dict(zip(_X, _vector("statistics"), strict=True))), "statistics")
    rows = store.read("statistics")
    # Sizes are counted once per group, not per row, so large groups cost no more than small ones.
    fine = rows.groupBy("_fine", "_coarse").count()
    coarse = fine.groupBy("_coarse").agg(F.sum("count").alias("_n"))
    groups = fine.join(coarse, "_coarse").select(
        "_fine", "_coarse", F.when(F.col("count") >= least_rows, F.col("_fine")).when(F.col("_n") >= least_rows, F.col("_coarse"))
        .otherwise("").alias("_group"))
    store.overwrite(groups, "groups")
    groups = store.read("groups")
    # A row counts in every fit that it belongs to and that some group is judged by, not only in its own group's.
    fits = (groups.select("_fine", F.explode(F.array_distinct(F.array("_fine", "_coarse", F.lit("")))).alias("_fit"))
            .join(groups.select(F.col("_group").alias("_fit")).distinct(), "_fit").groupBy("_fine").agg(F.collect_list("_fit").alias("_fits")))
    store.overwrite(rows.drop("_coarse").join(groups.select("_fine", "_group").join(fits, "_fine"), "_fine").drop("_fine"), "grouped")
    rows = store.read("grouped")
    fitted = rows.select(F.explode("_fits").alias("_group"), *_X)

    middle = fitted.groupBy("_group").agg(*(F.percentile_approx(x, 0.5).alias(f"m{x}") for x in _X))
    off = [F.abs(F.col(x) - F.col(f"m{x}")) / FLOOR**0.5 for x in _X]
    near = fitted.join(middle, "_group").withColumn("_d", sum(off[1:], off[0]))
    for step in range(steps):
        edge = near.groupBy("_group").agg(F.percentile_approx("_d", half).alias("_edge"))
        store.overwrite(_fitted(near.join(edge, "_group").filter("_d <= _edge")), f"fit-{step}")
        near = _distance(fitted, store.read(f"fit-{step}"))
    # The kept half is narrower than the whole; the median distance says by how much.
    scale = near.groupBy("_group").agg(F.greatest(F.lit(1.0), F.percentile_approx("_d", 0.5) / chi_square(0.5, DIMENSIONS)).alias("_scale"))
    distance = F.col("_d") / F.col("_scale") / chi_square(confidence, DIMENSIONS)
    judged = _distance(rows, store.read(f"fit-{steps - 1}"))
    return judged.join(scale, "_group").select("_rest.*", "statistics", distance.alias("distance"), (distance > 1).alias("outlier"))
