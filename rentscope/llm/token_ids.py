"""Token ids of whole texts, word by word.

The word-level vocabularies these operators use never join characters across white space, so a
text's ids are those of its words in turn. Each batch therefore encodes its distinct words once and
lines the ids up by position.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Words made of these letters, then of these marks, are one token run each whatever stands beside
#: them, so the runs are encoded and remembered apart. Apostrophes (contractions) and ``<`` (special
#: tokens) are left out, and words with them are encoded as they are.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[.,;:!?*#$%&|()\"/_=+>-]*)$"
_REMEMBERED = 300_000


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: (index into the distinct words, words per text, distinct words).

    Null and empty texts have none."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    words = pc.ascii_split_whitespace(trimmed)
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    empty = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    flat = words.flatten()
    if empty.any():  # an empty text splits into one empty word
        flat = flat.filter(pc.not_equal(flat, ""))
        lengths[empty] = 0
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(), lengths, coded.dictionary


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` for every i, in one array."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class WordEncoder:
    """Encodes words with a vocabulary file; remembers the runs of letters it has seen, up to a bound."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size()
        self.pieces = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self._ends = np.array([p.endswith("</w>") for p in self.pieces])
        self._forget()

    def _forget(self) -> None:
        """Known runs side by side with the number of their ids, which stand one after another in ``_ids``."""
        self._runs, self._counts, self._ids = pa.array([""]), np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _one_by_one(self, runs: list[str]) -> tuple[list[int], list[int]]:
        coded = [c.ids for c in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        return list(itertools.chain.from_iterable(coded)), list(map(len, coded))

    def _together(self, runs: list[str]) -> tuple[list[int], np.ndarray | list[int]]:
        """Ids and their numbers for runs of letters, from one call, told apart by the pieces that end a word."""
        ids = self.tokenizer.encode(" ".join(runs), add_special_tokens=False).ids
        cuts = np.flatnonzero(self._ends[ids]) + 1
        # A letter that the vocabulary's own rules split makes for more ends than runs.
        return (ids, np.diff(cuts, prepend=0)) if len(cuts) == len(runs) else self._one_by_one(runs)

    def _learn(self, runs: pa.Array) -> None:
        letters = pc.utf8_is_alpha(runs)
        plain, other = runs.filter(letters), runs.filter(pc.invert(letters))
        found = [self._together(plain.slice(i, 500).to_pylist()) for i in range(0, len(plain), 500)]
        if len(other):
            found.append(self._one_by_one(other.to_pylist()))
        self._runs = pa.concat_arrays([self._runs, plain, other])
        self._ids = np.concatenate([self._ids, *(np.array(ids, np.uint32) for ids, _ in found)])
        self._counts = np.concatenate([self._counts, *(np.array(counts, np.int64) for _, counts in found)])

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the runs that ``words`` consist of: (ids of all known runs, ids per run, each word's two runs)."""
        if len(self._runs) > _REMEMBERED:
            self._forget()
        parts = pc.extract_regex(words, _PLAIN)
        first = pc.if_else(pc.is_null(parts), words, pc.utf8_lower(pc.struct_field(parts, "letters")))
        runs = pa.concat_arrays([first, pc.fill_null(pc.struct_field(parts, "marks"), "")])
        at = pc.index_in(runs, value_set=self._runs)
        if at.null_count:
            self._learn(pc.unique(runs.filter(pc.is_null(at))))
            at = pc.index_in(runs, value_set=self._runs)
        return self._ids, self._counts, at.to_numpy().reshape(2, -1).T

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all ``texts`` in one array, ids per text, and where sentences end.

        The last array holds, in rising order, how many ids stand before each end of a word that
        closes with a full stop, question or exclamation mark."""
        codes, per_text, words = split_words(texts)
        ids, counts, runs = self.encode(words)
        runs = runs[codes].ravel()
        lengths = counts[runs]
        ends = np.cumsum(lengths)[1::2]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        closing = pc.match_substring_regex(words, r"[.!?]$").to_numpy(zero_copy_only=False)
        return ids[ragged((np.cumsum(counts) - counts)[runs], lengths)], np.diff(bounds), ends[closing[codes]]


def with_end_ids(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids with ``end_id`` after each text, and the new lengths."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This Python process's encoder for a vocabulary file, loaded on first use."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


#: Texts that a task works on at a time, which bounds its memory.
ROWS = 1024
#: Bytes of rows that Spark hands to Python at once. Both sides hold a batch whole.
BATCH_BYTES = 8 << 20


def bound_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the session's batches to at most ``BATCH_BYTES``.

    Spark's own bounds suit short rows: long texts would make batches of some tens of megabytes.
    A setting with a unit, such as 4m, is the user's own and stays."""
    setting, conf = "spark.sql.execution.arrow.maxBytesPerBatch", docs.sparkSession.conf
    now = conf.get(setting).lower().removesuffix("b")
    if now.lstrip("-").isdigit() and not 0 < int(now) <= BATCH_BYTES:
        conf.set(setting, str(BATCH_BYTES))
    return docs


def _one_by_one(batches: Iterator) -> Iterator:
    """The batches; memory that Arrow keeps after work on one is given back before the next."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The record batches, cut to at most ``rows`` rows."""
    return itertools.chain.from_iterable(
        (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)) for batch in _one_by_one(batches))


#: Bytes of text that an Arrow UDF works on at a time; its arrays take some tens of times as much.
SLICE_BYTES = 1 << 20


def stretches(texts: pa.Array, size: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Consecutive stretches of ``texts`` as (first, number of texts).

    After its first text a stretch holds at most ``size`` bytes, and a text longer than that is always
    a first one. So however long the texts of a batch are, a stretch is little larger than one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64) + 16)
    first = np.flatnonzero(np.diff(ends // size, prepend=-1))
    return list(zip(first.tolist(), np.diff(first, append=len(texts)).tolist(), strict=True))


def by_slices(compute: Callable[[pa.Array], pa.Array], size: int = SLICE_BYTES) -> Callable:
    """``compute`` as the body of an Arrow UDF that hands it about ``size`` bytes of values at a time."""
    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in _one_by_one(arrays):
            yield pa.concat_arrays([compute(some.slice(*at)) for at in stretches(some, size) or [(0, 0)]])

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return run
