"""Tokenizing a corpus through a table of its distinct words, and back.

A corpus has far fewer distinct words than words. Each task splits its texts into blocks and sorts
the distinct words of a block. The sorted lists are dealt out by word, so each distinct word reaches
one task, which encodes it once however many blocks have it. The ids then go back to the blocks,
where the texts stand as positions in the block's list, and are joined in by position. Texts are
split twice, once for the lists and once for the positions, which is cheaper than keeping both.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from rentscope.llm.token_ids import bound_batches, by_slices, encoder, ragged, slices, split_words

#: Words of a block, which bounds what a task holds when the ids come back.
BLOCK_WORDS = 4_000_000


def _packed(codes: np.ndarray) -> bytes:
    """Positions, compressed by byte plane: the high bytes are nearly all 0."""
    return pa.compress(np.ascontiguousarray(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, list[tuple[pa.Array, np.ndarray, np.ndarray]]]]:
    """A task's blocks: name, sorted distinct words, and slices of texts as (doc_ids, words per text, positions in the list)."""
    from pyspark import TaskContext

    def block(held: list) -> tuple:
        words = pc.unique(pa.concat_arrays([some for *_, some in held]))
        words = words.take(pc.sort_indices(words))
        texts = [(ids, lengths, pc.index_in(some, value_set=words).to_numpy(zero_copy_only=False)[codes]) for ids, lengths, codes, some in held]
        return f"{TaskContext.get().partitionId()}-{number}", words, texts

    held, n_words, number = [], 0, 0
    for batch in slices(batches):
        codes, lengths, words = split_words(batch.column("text"))
        held.append((batch.column("doc_id"), lengths, codes, words))
        n_words += len(codes)
        if n_words >= BLOCK_WORDS:
            yield block(held)
            held, n_words, number = [], 0, number + 1
    if held:
        yield block(held)


def _checksum(words: pa.Array) -> int:
    return zlib.crc32("".join((str(len(words)), *words[::64].to_pylist())).encode())


def _joined(words: pa.Array) -> bytes:
    """Words, which hold no line ends, as one compressed text. Sorted ones share their beginnings."""
    return pa.compress("\n".join(words.to_pylist()).encode(), "zstd", asbytes=True)


def _word_lists(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's list, cut into ``parts`` by a hash of the word, with the words' places in the list."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, words, _ in _blocks(batches):
            check = _checksum(words)
            part = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable").astype(np.int32)
            cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                places = order[cuts[k]:cuts[k + 1]]
                chosen = words.take(pa.array(places))
                yield pa.RecordBatch.from_pylist([{
                    "part": k, "block": name, "check": check, "n_words": len(places), "size": sum(pc.binary_length(chosen).to_pylist()) + len(places) - 1,
                    "words": _joined(chosen), "places": _packed(np.diff(places, prepend=0))}], _LISTS)

    return lists


_LISTS = pa.schema([("part", pa.int32()), ("block", pa.string()), ("check", pa.int64()), ("n_words", pa.int32()), ("size", pa.int64()),
                    ("words", pa.binary()), ("places", pa.binary())])


def _texts(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts of each block as positions in its list."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, words, found in _blocks(batches):
            check = _checksum(words)
            for doc_ids, lengths, codes in found:
                yield pa.RecordBatch.from_pylist([{"block": name, "check": check, "doc_ids": doc_ids.to_pylist(),
                                                   "lengths": lengths.tolist(), "codes": _packed(codes)}], schema)

    return texts


def _word_encoder(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8):
            # All blocks' lists together: a word that several blocks have is encoded once.
            lists = [pa.decompress(row["words"], row["size"], "zstd", asbytes=True).decode().split("\n") for row in batch.to_pylist()]
            ends = np.cumsum(list(map(len, lists)))
            coded = pa.concat_arrays([pa.array(words, pa.string()) for words in lists]).dictionary_encode()
            ids, counts, runs = encoder(tokenizer).encode(coded.dictionary)
            runs = runs[coded.indices.to_numpy()]
            lengths = counts[runs]
            per_word = lengths.sum(axis=1)
            flat = ids[ragged((np.cumsum(counts) - counts)[runs.ravel()], lengths.ravel())]
            at = np.concatenate([[0], np.cumsum(per_word)])
            rows = [(flat[at[a]:at[b]].astype("<i4"), per_word[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("block"), batch.column("check"), batch.column("places"), batch.column("n_words"), pa.array([_packed(x) for x, _ in rows], pa.binary()),
                pa.array([_packed(n) for _, n in rows], pa.binary()), pa.array([len(x) for x, _ in rows], pa.int32())],
                ["block", "check", "places", "n_words", "ids", "counts", "n_ids"])

    return encode


def _join_back(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The texts of one block: each word's position gives way to its ids."""
    rows = words.to_pylist()
    total = sum(r["n_words"] for r in rows)
    if rows and set(texts["check"].to_pylist()) != {r["check"] for r in rows}:
        raise ValueError("the rows came in another order the second time; store the table before it is encoded")
    starts, counts, flat, before = np.zeros(total, np.int64), np.zeros(total, np.int64), [], 0
    for r in rows:
        places, n = np.cumsum(_unpacked(r["places"], r["n_words"])), _unpacked(r["counts"], r["n_words"]).astype(np.int64)
        starts[places], counts[places] = before + np.cumsum(n) - n, n
        flat.append(_unpacked(r["ids"], r["n_ids"]))
        before += r["n_ids"]
    ids = np.concatenate([*flat, np.zeros(0, "<i4")]).astype("<u4")
    docs, found = [], []
    for i in range(texts.num_rows):
        lengths = texts["lengths"][i].values.to_numpy()
        codes = _unpacked(texts["codes"][i].as_py(), int(lengths.sum()))
        ends = np.concatenate([[0], np.cumsum(counts[codes])])[np.concatenate([[0], np.cumsum(lengths)])]
        own = ids[ragged(starts[codes], counts[codes])]
        docs.append(texts["doc_ids"][i].values)
        found.append(pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((ends * 4).astype("<i4")), pa.py_buffer(own)]))
    kind = texts.schema.field("doc_ids").type.value_type
    return pa.table({"doc_id": pa.chunked_array(docs, kind), "ids": pa.chunked_array(found, pa.binary())})


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of each row's whole ``text``.

    ``tokenizer`` is a word-level vocabulary file. A null or empty text has no ids, repeated rows are
    encoded like any others, and other columns are ignored. ``docs`` is read twice and has to give the
    same rows in the same order, as stored tables do; if a block's words differ, the run fails."""
    from pyspark.sql.pandas.types import to_arrow_schema

    key = docs.schema["doc_id"].dataType
    parts = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    read = bound_batches(docs).select("doc_id", "text")
    words = (read.mapInArrow(_word_lists(parts), "part int, block string, check long, n_words int, size long, words binary, places binary")
             .repartition(parts, "part")
             .mapInArrow(_word_encoder(tokenizer), "block string, check long, places binary, n_words int, ids binary, counts binary, n_ids int"))
    schema = StructType.fromDDL(f"block string, check long, doc_ids array<{key.simpleString()}>, lengths array<long>, codes binary")
    texts = read.mapInArrow(_texts(to_arrow_schema(schema)), schema)
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        _join_back, StructType([StructField("doc_id", key), StructField("ids", BinaryType())]))


def decode_ids(ids: Column, tokenizer: str) -> Column:
    """The text that ``ids`` stand for: each id joined with its piece, with a space between pieces."""
    def decode(some: pa.Array) -> pa.Array:
        some = pc.fill_null(some, b"")
        sizes = pc.binary_length(some).to_numpy() // 4
        flat = np.frombuffer(b"".join(some.to_pylist()), "<u4")
        pieces = pa.array(encoder(tokenizer).pieces).take(pa.array(flat))
        return pc.binary_join(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pieces), " ")

    return F.arrow_udf(by_slices(decode), "string")(ids)
