"""Small invented documents that the corpus tests share."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _row int"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invented(n: int, seed: int = 0, letters: str = "abcdefghij", length: int = 80) -> list[str]:
    """Texts of made-up words, made for the tests."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)]
    return [". ".join(" ".join(rng.choices(vocabulary, k=10)) for _ in range(rng.randint(1, length // 10))) + "."
            for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very short, very long, non-ASCII and repeated texts, made up for the tests."""
    return [None, "", " \n\t ", "a", "one two three", "Wörld's <|endoftext|> É 12 K İ", "x" * 5000,
            "same words here again and again", "same words here again and again", "long " * 20000]


def table(spark, texts):
    """Documents with extra columns, two of which share names with columns the operators use."""
    rows = [(i, t, None if i % 7 == 3 else "xx", None if i % 5 == 2 else "s", len(t or ""), "old", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
