"""License notices in texts, found by voting along diagonals.

Every run of ``GRAM`` words of a text is matched by hash with the runs of the known notices. A match
at word p of the text and word q of a notice votes for the diagonal p - q: a verbatim notice puts
all its votes on one diagonal, and a notice with a few words added or dropped spreads them over
neighbouring ones, which are merged before the share of the notice found is judged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.words import word_array

GRAM = 3


@dataclass(frozen=True)
class Notice:
    """A text that marks a license. A phrase counts only word for word, a notice also nearly so."""

    label: str
    words: str
    phrase: bool = False


PHRASES = (
    Notice("mit", "under the mit license", phrase=True),
    Notice("apache-2", "apache license version 2", phrase=True),
    Notice("cc-by-nc", "cc by nc", phrase=True),
)

#: Opening sentences of common license notices, lower case and without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                  "software and associated documentation files"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this "
                       "file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are "
                  "permitted provided that the following conditions are met"),
    Notice("gpl", "licensed under the gnu general public license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the "
                  "terms of the gnu general public license"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    Notice("all-rights-reserved", "all rights reserved no part of this publication may be reproduced"),
)


def _gram(words: Column, at: Column) -> Column:
    """Hash of the ``GRAM`` words from index ``at`` on."""
    return F.xxhash64(*(F.get(words, at + i) for i in range(GRAM)))


def _notice_grams(docs: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per notice and word run: ``notice``, ``q``, ``gram``, ``gram_words``, ``n_grams``."""
    rows = []
    for k, notice in enumerate(notices):
        words = notice.words.split()
        if len(words) < GRAM:
            raise ValueError(f"a notice needs {GRAM} words: {notice.words!r}")
        runs = [words[q:q + GRAM] for q in range(len(words) - GRAM + 1)]
        rows += [(k, notice.label, notice.phrase, q, run, len(runs)) for q, run in enumerate(runs)]
    frame = docs.sparkSession.createDataFrame(
        rows, "notice int, label string, phrase boolean, q int, gram_words array<string>, n_grams int")
    return frame.withColumn("gram", _gram(F.col("gram_words"), F.lit(0)))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES,
                 min_share: float = 0.8, max_drift: int = 2) -> DataFrame:
    """``docs`` without its text, with ``n_words`` and ``found``: the spans of notices in each text.

    ``found`` is an array of (label, phrase, first_word, end_word, share), empty for a text without
    notices, a null or an empty one. A phrase span holds exactly its words; any other span holds at
    least ``min_share`` of its notice, on diagonals at most ``max_drift`` apart. Each row of
    ``docs`` gives one row, repeated or not; columns named like the results are replaced."""
    spans_of = ["_row", "notice", "label", "phrase", "n_grams"]
    grams = _notice_grams(docs, notices)
    known = [r.gram for r in grams.select("gram").distinct().collect()]  # as many as the notices have
    rest = [c for c in docs.columns if c not in ("text", "n_words", "found")]

    words = F.col("_words")
    # Every run is hashed and looked up here; only runs that some notice has become rows.
    matches = F.filter(
        F.transform(F.sequence(F.lit(0), F.size(words) - GRAM), lambda p: F.struct(p.alias("p"), _gram(words, p).alias("gram"))),
        lambda run: run["gram"].isin(known))
    split = (docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*rest).alias("_rest"),
                         word_array(F.col("text")).alias("_words")))
    runs = (split.withColumn("_hits", F.when(F.size(words) >= GRAM, matches))
            .select("_row", "_rest", F.size(words).cast("long").alias("n_words"),
                    F.transform("_hits", lambda h: F.struct(
                        h["p"].alias("p"), h["gram"].alias("gram"),
                        F.slice(words, h["p"] + 1, GRAM).alias("hit_words"))).alias("_hits"))
            .select("_row", "_rest", "n_words", F.explode_outer("_hits").alias("_hit"))
            .select("_row", "_rest", "n_words", "_hit.*"))
    # Equal hashes are confirmed on the words themselves.
    votes = runs.join(F.broadcast(grams), (runs.gram == grams.gram) & (runs.hit_words == grams.gram_words), "left")

    diagonals = votes.groupBy(*spans_of, "_rest", "n_words", (F.col("p") - F.col("q")).alias("diagonal")).agg(
        F.count("q").alias("votes"), F.min("p").alias("first_word"), (F.max("p") + GRAM).alias("end_word"))
    along = Window.partitionBy("_row", "notice").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = F.when(F.col("phrase") | (F.coalesce(drift, F.lit(max_drift + 1)) > max_drift), 1).otherwise(0)
    spans = (diagonals.withColumn("_new", apart).withColumn("_span", F.sum("_new").over(along))
             .groupBy(*spans_of, "_rest", "n_words", "_span")
             .agg(F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"),
                  F.max("end_word").alias("end_word"))
             .withColumn("share", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams"))))
    whole = F.when(F.col("phrase"), F.col("votes") == F.col("n_grams")).otherwise(F.col("share") >= min_share)
    found = F.sort_array(F.collect_list(F.when(
        F.col("notice").isNotNull() & whole, F.struct("first_word", "end_word", "label", "phrase", "share"))))
    return spans.groupBy("_row", "_rest", "n_words").agg(found.alias("found")).select("_rest.*", "n_words", "found")
