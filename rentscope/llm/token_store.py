"""Token ids on disk with random access: directly addressable codes.

An id is cut into chunks of eight bits. The first level holds every id's lowest chunk and a bitmap
that says which ids go on; the next level holds the next chunk of those only, and so forth. A rank
directory counts a bitmap's ones up to each block, so any token is found with one count per level,
without decoding its neighbours.

A store is a Parquet folder of segments, which Spark writes and commits: each row holds the codes
of some consecutive documents. Segments follow in ascending order of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope.llm.token_ids import bound_batches, encoder, slices, with_end_ids

#: Bytes of a bitmap between two entries of its rank directory.
RANK_BYTES = 64
_LEVEL = "struct<chunks:binary,more:binary,ranks:binary>"
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids``: ``chunks``, the ``more`` bitmap (lowest bit first) and its ``ranks``."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        ones = np.add.reduceat(_ONES[bits], np.arange(0, len(bits), RANK_BYTES), dtype=np.uint32) if len(bits) else []
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u4")
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << 8
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place`` of a segment, found without decoding any other."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        byte, bit = divmod(place, 8)
        if not level["more"][byte] >> bit & 1:
            break
        block = byte // RANK_BYTES
        before = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        between = int.from_bytes(level["more"][block * RANK_BYTES:byte] + bytes([level["more"][byte] & ((1 << bit) - 1)]), "little")
        place = before + between.bit_count()
    return value


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them as a new store, by ascending doc_id, nulls first.

    ``end_id`` closes each document; a null or empty text has only that. Repeated documents are kept
    as often as they occur. Other columns are ignored."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, part, place, before = encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches):
            ids, lengths = with_end_ids(*words.encode_texts(batch.column("text"))[:2], end_id)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([place], pa.int32()), pa.array([before], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                pa.array([lengths.tolist()], pa.list_(pa.int64())),
                pa.array([encode_levels(ids)], pa.list_(pa.struct([(n, pa.binary()) for n in ("chunks", "more", "ranks")]))),
            ], ["part", "segment", "before", "doc_ids", "lengths", "levels"])
            place, before = place + 1, before + len(ids)

    key = docs.schema["doc_id"].dataType.simpleString()
    (bound_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, f"part int, segment int, before long, doc_ids array<{key}>, lengths array<long>, "
                         f"levels array<{_LEVEL}>")
     .write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store; ``first_token`` is how many tokens of the whole store stand before one."""
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)))
    starts, n = [], 0
    for part, size in sorted(sizes.collect()):  # one row per partition of the writing job
        starts.append((part, n))
        n += size
    return (segments.join(F.broadcast(spark.createDataFrame(starts, "part int, _start long")), "part")
            .withColumn("first_token", F.col("_start") + F.col("before")).drop("_start", "before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (tokens of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers."""
    segments = read_segments(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids = decode_levels(batch.column("levels")[0].as_py())
            lengths = batch.column("lengths")[0].values.to_numpy()
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends]).astype("<i4") * 4
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_ids")[0].values, pa.array(ends - lengths + batch.column("first_token")[0].as_py()),
                pa.array(lengths), pa.Array.from_buffers(pa.binary(), len(lengths), [
                    None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]),
            ], ["doc_id", "start", "n_tokens", "ids"])

    schema = StructType([StructField("doc_id", segments.schema["doc_ids"].dataType.elementType),
                         StructField("start", LongType()), StructField("n_tokens", LongType())]).add("ids", "binary")
    return segments.select("first_token", "doc_ids", "lengths", "levels").mapInArrow(decode, schema)


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """``positions`` (a long column ``position`` in the whole store) with the ``token`` at each place.

    Each position meets only its own segment, through the block of the store it falls in."""
    block = 1 << 20
    segments = read_segments(spark, path).withColumn("size", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))
    blocks = segments.withColumn("_block", F.explode(F.sequence(
        F.floor(F.col("first_token") / block), F.floor((F.col("first_token") + F.col("size") - 1) / block))))
    look_up = F.udf(lambda levels, place: token_at([level.asDict() for level in levels], place), "long")
    inside = (F.col("position") >= F.col("first_token")) & (F.col("position") < F.col("first_token") + F.col("size"))
    return (positions.withColumn("_block", F.floor(F.col("position") / block)).join(blocks, "_block").filter(inside)
            .select(*positions.columns, look_up("levels", (F.col("position") - F.col("first_token")).cast("int")).alias("token")))
