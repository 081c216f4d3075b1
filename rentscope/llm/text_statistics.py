"""Surface statistics of whole texts, a batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentscope.llm.token_ids import split_words

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks",
         "n_digits", "n_lines", "n_distinct_words", "n_doubled_words")

_SPACES = b" \t\n\v\f\r"
_CLASSES = {"n_symbols": b"#*$%&|<>", "n_upper": bytes(range(65, 91)), "n_digits": b"0123456789",
            "n_marks": bytes(c for c in range(33, 127) if not chr(c).isalnum())}


def _per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive stretches of ``lengths``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(lengths)
    return sums[ends] - sums[ends - lengths]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` occur more than once."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1 if len(codes) else np.zeros(0, bool)


def _distinct(owner: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """How many different ``codes`` each of ``n`` owners has."""
    width = int(codes.max()) + 1 if len(codes) else 1
    pairs = pa.array(owner * width + codes).unique().to_numpy()
    return np.bincount(pairs // width, minlength=n)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts by name (see ``NAMES``), one number for each text; all are 0 for a null or empty text.

    Words stand between ASCII white space. ``word_chars``: their characters. ``n_dup_lines``: lines
    with a word that equal an earlier line. ``n_repeat_words``: words in runs of three that occur twice
    or more. ``n_doubled_words``: words equal to the one before."""
    n = len(texts)
    texts = pc.fill_null(texts, "")
    raw = [t.as_buffer() for t in texts]
    bytes_of = np.zeros((n, 256), np.int64)
    for i, buffer in enumerate(raw):
        bytes_of[i] = np.bincount(np.frombuffer(buffer, np.uint8), minlength=256)
    found = {name: bytes_of[:, list(chars)].sum(axis=1) for name, chars in _CLASSES.items()}
    inside = bytes_of[:, 0x80:0xC0].sum(axis=1)  # bytes that continue a character
    found["word_chars"] = bytes_of.sum(axis=1) - inside - bytes_of[:, list(_SPACES)].sum(axis=1)

    lines = pc.split_pattern(texts, "\n")
    counts = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = lines.flatten().dictionary_encode()
    worded = pc.not_equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    keep = worded[codes]
    owner = np.repeat(np.arange(n), counts)[keep]
    found["n_lines"] = np.bincount(owner, minlength=n)
    found["n_dup_lines"] = found["n_lines"] - _distinct(owner, codes[keep], n)

    codes, lengths, _ = split_words(texts)
    owner = np.repeat(np.arange(n), lengths)
    found["n_words"] = lengths
    found["n_distinct_words"] = _distinct(owner, codes.astype(np.int64), n)
    doubled, covered = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    if len(codes) > 2:
        doubled[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
        whole = np.flatnonzero(owner[2:] == owner[:-2])
        keys = np.zeros(len(whole), np.uint64)
        for part in (owner[whole], *(codes[whole + k] for k in range(3))):  # 64-bit hash of the text and its three words
            keys = (keys ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        again = whole[_repeats(keys)]
        for k in range(3):
            covered[again + k] = True
    found["n_doubled_words"] = _per_text(doubled, lengths)
    found["n_repeat_words"] = _per_text(covered, lengths)
    return {name: found[name].astype(np.int64) for name in NAMES}
