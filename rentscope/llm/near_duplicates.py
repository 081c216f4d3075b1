"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document is its set of five-word shingles. Two permutations make all signature coordinates: the
first scatters the shingles, and the second one, shifted by k places, gives coordinate k. Documents
that agree in a band of coordinates are candidates, and every link is confirmed on the full sets.

Equal sets are one class from the start. Each class is first compared with one anchor: the class of
its bands that shares most bands with others, often the least edited copy of a text. That connects
most copies. A class that is left over then meets one member of each of its bands' largest components,
a different one in each band, which connects copies that differ too much from one anchor. Last, all
classes that share a band and still aren't connected are compared, so a group of copies costs little,
and no candidate is left out. The links make the components.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.token_ids import bound_batches, by_slices, split_words
from rentscope.storage import TableStore

SHINGLE = 5
BANDS, ROWS = 32, 4
#: 64-bit words of a set's parity bits.
PARITY = 16
_CELLS = 1 << 20
FILTER_BITS = 1 << 25
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles.

    A to Z count as lower case. A text of fewer words than a shingle is one shingle; a null text or
    one without words has none."""
    codes, lengths, words = split_words(pc.ascii_lower(texts))
    hashed = pd.util.hash_array(np.array(words.to_pylist(), dtype=object), categorize=False)[codes] if len(words) else np.zeros(0, np.uint64)
    sums = np.zeros(max(0, len(hashed) - SHINGLE + 1), np.uint64)
    for k in range(SHINGLE):
        sums = sums * _ODD + hashed[k:k + len(sums)]
    sums = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    sums ^= sums >> np.uint64(29)
    sets, at = [], 0
    for n in lengths.tolist():
        if n >= SHINGLE:
            sets.append(np.unique(sums[at:at + n - SHINGLE + 1]))
        elif n:
            short = n
            for h in hashed[at:at + n].tolist():
                short = short * int(_ODD) % 2**64 ^ h
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += n
    return sets


@functools.cache
def _shifted() -> np.ndarray:
    """Row i: the second permutation at cells i, i + 1, ... That is coordinate 0, 1, ... of cell i."""
    second = np.random.default_rng(1).permutation(_CELLS).astype(np.uint32)
    width = BANDS * ROWS
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[:width]]), width)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature of a non-empty set."""
    # The shingles' hash is the first permutation: it scatters them over the cells.
    cells = (shingles >> np.uint64(20)).astype(np.int64) & (_CELLS - 1)
    signature = _shifted()[cells[:4096]].min(axis=0)
    for i in range(4096, len(cells), 4096):
        signature = np.minimum(signature, _shifted()[cells[i:i + 4096]].min(axis=0))
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in signature.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = (keys ^ column) * _ODD
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _sketch(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    # Two sums over the set tell different sets apart with 128 bits.
    mixed = [s * (s >> np.uint64(7) | np.uint64(1)) for s in sets]
    sums = [[int(x.sum(dtype=np.uint64).view(np.int64)) for x in pair] for pair in zip(sets, mixed, strict=True)]
    bands = [band_keys(s) if len(s) else np.zeros(0, np.int64) for s in sets]
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
        ["n_shingles", "same", "bands"])


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of PARITY * 64 cells, whether an odd number of shingles falls in it.

    One shingle changes one bit, so two sets differ in at least as many shingles as bits."""
    cells = (shingles & np.uint64(PARITY * 64 - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=PARITY * 64) & 1).view(np.int64)


def _shingles(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    return pa.StructArray.from_arrays(
        [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
         pa.array([parity_bits(s) for s in sets], pa.list_(pa.int64()))],
        ["shingles", "size", "parity"])


def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of each two sets."""
    pairs = zip(a, b, strict=True)
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                        assume_unique=True)) for x, y in pairs], pa.int64())


_shared.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}


def _anchored(members: DataFrame) -> DataFrame:
    """Pairs (a < b) of each class and the most widely shared anchor of its bands."""
    ranks = members.groupBy("node").agg(F.sum("n").alias("rank"))
    anchors = members.join(ranks, "node").groupBy("band").agg(F.max(F.struct("rank", "node")).alias("top"))
    best = members.join(anchors, "band").filter("node <> top.node").groupBy("node").agg(F.max("top").alias("top"))
    return best.select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b")).distinct()


def _split(members: DataFrame, found: DataFrame, sets: DataFrame, store: TableStore, name: str) -> DataFrame:
    """The classes of all bands whose classes are in different components, with sizes and parity bits.

    ``main`` marks the band's largest component. Nothing is compared within it, so only the other
    classes look for partners."""
    placed = members.join(found, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    largest = (placed.groupBy("band", "component").count().groupBy("band")
               .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("parts"))
               .filter("parts > 1").select("band", F.col("top.component").alias("largest")))
    words = [F.get("parity", F.lit(i)).alias(f"_p{i}") for i in range(PARITY)]
    store.overwrite(placed.join(largest, "band").select("band", "node", "component", (F.col("component") == F.col("largest")).alias("main"))
                    .join(sets.select("node", "size", *words), "node"), name)
    return store.read(name)


def _candidates(x: DataFrame, y: DataFrame, percent: int, also: Column) -> DataFrame:
    """Pairs (a < b) of an ``x`` and a ``y`` that share a band, are in different components and may be near-duplicates.

    Left out are only pairs whose sizes or parity bits show that they differ in too many shingles."""
    x, y = x.alias("x"), y.alias("y")
    most = (F.col("x.size") + F.col("y.size")) * (100 - percent)
    bits = [F.bit_count(F.col(f"x._p{i}").bitwiseXOR(F.col(f"y._p{i}"))) for i in range(PARITY)]
    return (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & also
                   & (F.abs(F.col("x.size") - F.col("y.size")) * (100 + percent) <= most)
                   & (sum(bits[1:], bits[0]) * (100 + percent) <= most))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())


def _dealt(split: DataFrame, percent: int) -> DataFrame:
    """Pairs of each class outside a band's largest component with one member of that, another in each band."""
    mixed = F.xxhash64("node", "band")
    drawn = split.filter("main").groupBy("band").agg(F.min_by(F.struct(*(c for c in split.columns if c != "band")), mixed).alias("_y"))
    return _candidates(split.filter("NOT main"), drawn.select("band", "_y.*"), percent, F.lit(True))


def _apart(split: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that share a band, aren't connected and may be near-duplicates."""
    return _candidates(split.filter("NOT main"), split, percent, F.col("y.main") | (F.col("x.node") < F.col("y.node")))


def _likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``wanted``: all that are, and few others.

    A bitmap of FILTER_BITS hashed keys goes to every task, so most rows needn't be shuffled to find
    out. Its size is fixed; when it fills up, more rows pass, and none is lost."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    bits = (wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    at = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_place", place).withColumn("_part", F.bitmap_bucket_number("_place"))
            .join(F.broadcast(bits), "_part").filter(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0)
            .drop("_place", "_part", "_bits"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose shared shingles are at least ``percent`` hundredths of all their shingles."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"_{name}"))
    shared = F.arrow_udf(_shared, "long")(F.col("_a"), F.col("_b"))
    total = F.octet_length("_a") / 8 + F.octet_length("_b") / 8
    return (pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", total.alias("total"), shared.alias("shared"))
            .filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def components(links: DataFrame, store: TableStore, name: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that ``links`` (a, b) connect it with.

    Each pass takes the smallest component among a node's neighbours and then that component's own,
    so paths shorten fast. Nothing is gathered by node, however many links one has."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    store.overwrite(both, f"{name}-links")
    both = store.read(f"{name}-links")
    store.overwrite(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                    .select("node", F.least("node", "least").alias("component")), f"{name}-0")
    turn = 0
    while True:
        now = store.read(f"{name}-{turn}")
        near = (both.join(now.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        nearer = now.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jumps = now.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        turn += 1
        store.overwrite(nearer.join(jumps, "component", "left")
                        .select("node", "old", F.least("component", "beyond").alias("component")), f"{name}-{turn}")
        if store.read(f"{name}-{turn}").filter("old <> component").isEmpty():
            return store.read(f"{name}-{turn}").select("node", "component")


def near_duplicates(docs: DataFrame, percent: int = 75, store: TableStore | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked when they share ``percent`` hundredths of their joint shingles or more.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks the document that has
    it. Texts without words are linked with nothing. A row without doc_id is kept and has no
    component. Other columns are ignored."""
    store = store or TableStore.scratch(docs.sparkSession, "near-duplicates")
    store.overwrite(bound_batches(docs).select("doc_id", F.arrow_udf(by_slices(_sketch), "n_shingles long, same array<long>, bands array<long>")("text").alias("_s"))
                    .select("doc_id", "_s.*"), "sketches")
    sketches = store.read("sketches")
    worded = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = worded.groupBy("same").agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands"))
    members = classes.select("node", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    store.overwrite(members.join(sizes, "band"), "members")
    members = store.read("members")

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    store.overwrite(_likely(docs.select("doc_id", "text"), wanted, "doc_id").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                    .select(F.col("doc_id").alias("node"), F.arrow_udf(by_slices(_shingles), "shingles binary, size long, parity array<long>")("text").alias("_s"))
                    .select("node", "_s.*"), "sets")
    sets = store.read("sets")

    store.overwrite(_linked(_anchored(members), sets, percent), "links")
    for name, choose in (("dealt", _dealt), ("apart", _apart)):
        found = components(store.read("links"), store, f"before-{name}")
        store.overwrite(choose(_split(members, found, sets, store, f"{name}-split"), percent), name)
        pairs = store.read(name)
        wanted = _likely(sets, pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
        store.append(_linked(pairs, wanted, percent), "links")
    found = components(store.read("links"), store, "all")

    of_class = classes.select("same", "node").join(found, "node", "left").select(
        "same", F.coalesce("component", "node").alias("_component"))
    own: Column = F.when(F.col("n_shingles") > 0, F.col("_component"))
    return (sketches.select("doc_id", "n_shingles", "same").join(of_class, "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
