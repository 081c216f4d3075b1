"""Packing documents into fixed-size training sequences, in order and with little padding.

Documents stay in the order in which Spark reads them. A dynamic programme chooses where one
sequence ends and the next begins: at the end of a document, or for a small penalty at the end of a
sentence. It minimises padding plus penalties. The best start for a sequence that ends at a given
boundary is the minimum over a sliding window of earlier boundaries, which a monotone queue keeps,
so the time grows with the number of boundaries only.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from rentscope.llm.token_ids import bound_batches, encoder, slices, with_end_ids

SENTENCE_PENALTY = 3.0
FORCED_PENALTY = 200.0


def _marked(total: int, *places: np.ndarray) -> np.ndarray:
    """Whether each position from 0 to ``total`` is among ``places``."""
    found = np.zeros(total + 1, bool)
    for some in places:
        found[some] = True
    return found


def _unpadded_starts(bounds: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    """For each boundary, the earlier ones a power of two of tokens before it.

    Those of boundary j stand at ``first[j]`` to ``first[j + 1] - 1`` of the second list."""
    index = np.full(int(bounds[-1]) + 1, -1)
    index[bounds] = np.arange(len(bounds))
    ends, starts = [], []
    for size in (1 << np.arange(window.bit_length())).tolist():
        if size < window:
            j = np.searchsorted(bounds, size)
            i = index[bounds[j:] - size]
            ends.append(np.flatnonzero(i >= 0) + j)
            starts.append(i[i >= 0])
    order = np.argsort(every := np.concatenate(ends), kind="stable")
    first = np.searchsorted(every[order], np.arange(len(bounds) + 1))
    return first.tolist(), np.concatenate(starts)[order].tolist()


def choose_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> np.ndarray:
    """Token positions where sequences of at most ``window`` tokens begin, with the final end last.

    Both inputs are rising positions in the token stream; the last document end closes it. A
    sequence is padded to ``window`` unless its length is a power of two. Where no document or
    sentence ends within reach, a cut anywhere in the stretch costs ``FORCED_PENALTY``."""
    total = int(doc_ends[-1]) if len(doc_ends) else 0
    if not total:
        return np.zeros(1, np.int64)
    document, sentence = _marked(total, doc_ends), _marked(total, sentence_ends)
    bounds = np.flatnonzero(_marked(total, np.zeros(1, np.int64), doc_ends, sentence_ends))
    long = np.flatnonzero(np.diff(bounds) > window // 2)
    if len(long):
        forced = [np.arange(bounds[k] + window // 8, bounds[k + 1], window // 8 or 1) for k in long]
        bounds = np.flatnonzero(_marked(total, bounds, *forced))
    penalty = np.where(document[bounds], 0.0, np.where(sentence[bounds], SENTENCE_PENALTY, FORCED_PENALTY))

    first, starts = _unpadded_starts(bounds, window)
    at, cost, penalties = bounds.tolist(), (penalty + window - bounds).tolist(), penalty.tolist()
    best, came, queue = [0.0] * len(at), [0] * len(at), deque([(0.0, 0, 0)])  # (cost + position, position, index)
    for j in range(1, len(at)):
        here = at[j]
        while queue[0][1] < here - window:
            queue.popleft()
        key, _, i = queue[0]
        least = key + cost[j]
        if first[j] != first[j + 1]:
            for k in starts[first[j]:first[j + 1]]:
                if best[k] + penalties[j] < least:
                    least, i = best[k] + penalties[j], k
        best[j], came[j] = least, i
        key = least + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, j))
    cuts, j = [at[-1]], len(at) - 1
    while j:
        j = came[j]
        cuts.append(at[j])
    return np.array(cuts[::-1], np.int64)


#: Sequences that wait for the texts to come. The choice of a cut hardly depends on texts further on.
HELD_BACK = 16


@dataclass
class _Stream:
    """Texts that are not packed yet, or only in part: their remaining ids and where those came from."""

    doc_ids: pa.Array
    done: np.ndarray  # ids of each text that are packed already
    lengths: np.ndarray  # ids that remain
    ids: np.ndarray
    sentence_ends: np.ndarray

    def followed_by(self, other: _Stream) -> _Stream:
        return _Stream(pa.concat_arrays([self.doc_ids, other.doc_ids]), np.concatenate([self.done, other.done]),
                       np.concatenate([self.lengths, other.lengths]), np.concatenate([self.ids, other.ids]),
                       np.concatenate([self.sentence_ends, other.sentence_ends + len(self.ids)]))

    def after(self, cut: int) -> _Stream:
        ends = np.cumsum(self.lengths)
        first = int(np.searchsorted(ends, cut, side="right"))
        done, lengths = self.done[first:].copy(), self.lengths[first:].copy()
        if len(lengths):
            begun = cut - int(ends[first] - self.lengths[first])
            done[0] += begun
            lengths[0] -= begun
        return _Stream(self.doc_ids.slice(first), done, lengths, self.ids[cut:], self.sentence_ends[self.sentence_ends > cut] - cut)

    def pieces(self, cuts: np.ndarray, sequence: int) -> pa.RecordBatch:
        """The stretches between ends of texts and ``cuts``, up to the last cut."""
        ends = np.cumsum(self.lengths)
        last = int(cuts[-1])
        edges = np.flatnonzero(_marked(last, cuts, ends[ends <= last]))
        start = edges[:-1]
        doc, seq = np.searchsorted(ends, start, side="right"), np.searchsorted(cuts, start, side="right") - 1
        raw = pa.py_buffer(np.ascontiguousarray(self.ids[:last], "<u4"))
        offsets = pa.py_buffer((edges * 4).astype("<i4"))
        return pa.RecordBatch.from_arrays([
            self.doc_ids.take(pa.array(doc)), pa.array(start - (ends - self.lengths)[doc] + self.done[doc]), pa.array(np.diff(edges)),
            pa.Array.from_buffers(pa.binary(), len(start), [None, offsets, raw]), pa.array((self.done + self.lengths)[doc]),
            pa.array(seq + sequence), pa.array(start - cuts[seq]),
        ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _packer(tokenizer: str, window: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33  # ids of different tasks never meet
        waiting = None
        for batch in slices(batches):
            ids, lengths, sentence_ends = encode.encode_texts(batch.column("text"))
            # Each document's end id moves the later positions on by one.
            before = np.searchsorted(np.cumsum(lengths), sentence_ends, side="left")
            ids, lengths = with_end_ids(ids, lengths, end_id)
            new = _Stream(batch.column("doc_id"), np.zeros(len(lengths), np.int64), lengths, ids, sentence_ends + before)
            waiting = waiting.followed_by(new) if waiting else new
            cuts = choose_cuts(np.cumsum(waiting.lengths), waiting.sentence_ends, window)[:-HELD_BACK]
            if len(cuts) > 1:
                yield waiting.pieces(cuts, sequence)
                sequence += len(cuts) - 1
                waiting = waiting.after(int(cuts[-1]))
        if waiting and len(waiting.ids):
            yield waiting.pieces(choose_cuts(np.cumsum(waiting.lengths), waiting.sentence_ends, window), sequence)

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``window`` tokens.

    ``tokenizer`` is a vocabulary file; ``end_id`` closes each document, so a null or empty text
    still has one token. Columns: doc_id, start (the document's tokens before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (from 0, gapless within the
    sequence). Every token is in exactly one piece. Repeated rows are packed as often as they occur,
    other columns are ignored, and nothing is shuffled."""
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("start", LongType()),
        StructField("length", LongType()), StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return bound_batches(docs).select("doc_id", "text").mapInArrow(_packer(tokenizer, window, end_id), schema)
