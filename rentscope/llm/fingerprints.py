"""I-Match fingerprints: hashes of a text's informative terms.

Only terms within a band of inverse document frequency count: rarer ones are mostly typing errors
and names, commoner ones say nothing. A text's distinct terms of the band are sorted and hashed once
for each of several random subsets of that lexicon. One changed term alters only the hashes of the
subsets that hold it, so the share of equal hashes tells how alike two texts are. The subsets keep
different shares of the lexicon: large ones tell small edits apart, small ones still agree between
long texts that share only a part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.words import word_array


@dataclass(frozen=True)
class Lexicon:
    """Hashes of the terms that fingerprints use.

    A term of the band is in at least ``n_docs * exp(-max_idf)`` texts, so there are never more than
    ``exp(max_idf)`` times as many terms as a text has distinct words on average, whatever the size
    of the corpus. That makes the lexicon small enough to be part of the plan."""

    terms: tuple[int, ...]


def fit_lexicon(texts: DataFrame, text: str = "text", min_idf: float = 1.5, max_idf: float = 6.0) -> Lexicon:
    """The terms of column ``text`` whose ln(texts / texts with the term) lies in the band."""
    n_docs = texts.count()
    term = F.explode(F.array_distinct(F.transform(word_array(F.col(text)), lambda w: F.xxhash64(w))))
    idf = F.log(F.lit(float(max(n_docs, 1))) / F.col("count"))
    band = (texts.select(term.alias("term")).groupBy("term").count()
            .filter(idf.between(min_idf, max_idf)).select("term"))
    return Lexicon(tuple(sorted(r.term for r in band.collect())))


#: Each level has CLASSES subsets, and each of those keeps one term in 2 ** bits of the lexicon.
LEVEL_BITS = (3, 5, 7, 9)
CLASSES = 8


def _class(term: Column, level: int) -> Column:
    """A term's class at a level, from ten bits of its hash that no other level looks at."""
    return F.shiftright(term, 10 * level).bitwiseAND(F.lit((1 << LEVEL_BITS[level]) - 1))


def _short_hash(terms: Column) -> Column:
    return F.xxhash64(terms).bitwiseAND(F.lit(0xFFFFFFFF))


def add_fingerprint(rows: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``rows`` with column ``name``: one hash for each lexicon subset, null where it has no term of the text.

    The last two elements stand for the whole lexicon and for all distinct terms, in the band or
    not, so that texts without any term of the band still differ. Null and empty texts have equal fingerprints. Order and number of
    repeats of words don't matter, and equal texts have equal fingerprints."""
    known = ",".join(map(str, lexicon.terms)) or "NULL"
    terms = F.array_sort(F.array_distinct(F.transform(word_array(F.col(text)), lambda w: F.xxhash64(w))))
    levels, subsets = {}, []
    for level in range(len(LEVEL_BITS)):
        levels[f"_level{level}"] = F.filter("_band", lambda t: _class(t, level) < CLASSES)
        for k in range(CLASSES):
            kept = F.filter(f"_level{level}", lambda t: _class(t, level) == k)
            subsets.append(F.when(F.size(kept) > 0, _short_hash(kept)))
    return (rows.withColumn("_terms", terms)
            .withColumn("_band", F.expr(f"filter(_terms, t -> t IN ({known}))"))
            .withColumns(levels)
            .withColumn(name, F.array(*subsets, F.when(F.size("_band") > 0, _short_hash(F.col("_band"))),
                                      _short_hash(F.col("_terms"))))
            .drop("_terms", "_band", *levels))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, 0 to 1, among those that either of two fingerprints has."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    either = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    return F.size(F.filter(pairs, lambda p: p["a"] == p["b"])) / either


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as one string: 8 hexadecimal digits for each subset, ``-`` for none."""
    return F.concat_ws(".", F.transform(prints, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h), 8, "0")), F.lit("-"))))
