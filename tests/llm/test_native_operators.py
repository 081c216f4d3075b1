"""License notices, shards and fingerprints, which use Spark's own functions only."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rentscope.llm import fingerprints, license_scan, sharding
from tests.llm.helpers import SCHEMA, invented, odd_texts, table


def _places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    wanted = phrase.split()
    return len(words), [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]


def test_phrases_are_found_word_for_word(spark):
    texts = odd_texts() + [
        "Released under the MIT License.", "CC BY-NC 4.0 and cc by nc cc by nc", "under the mit, license! under the mitt license",
        "Apache License, Version 2.0; apache license version 3", "under under the mit license", "licenKe under the mit license"]
    got = {r.doc_id: r for r in license_scan.find_notices(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        for notice in license_scan.PHRASES:
            n_words, places = _places(text, notice.words)
            found = [s.first_word for s in got[i].found if s.phrase and s.label == notice.label]
            assert (got[i].n_words, sorted(found)) == (n_words, places), text


def test_notices_with_a_few_changed_words_are_found(spark):
    notice = next(n for n in license_scan.NOTICES if n.label == "bsd").words.split()
    added = notice[:12] + ["kindly"] + notice[12:]
    texts = [" ".join(["before"] * 5 + added), " ".join(notice[:8]), " ".join(notice[::-1])]
    labels = [[s.label for s in r.found] for r in license_scan.find_notices(table(spark, texts)).orderBy("doc_id").collect()]
    assert labels == [["bsd"], [], []]


def test_shards_are_level_gapless_and_computable(spark):
    for n in (0, 1, 2, 3, 7, 16, 17, 1000):
        rows = spark.range(n).select((F.col("id") % 10).alias("key"), F.lit("old").alias("shard"))
        got = sharding.assign_shards(rows, ["key"], 16, seed=5).collect()
        assert sorted(r.row_number for r in got) == list(range(n))
        slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
        assert all(v == list(range(len(v))) for v in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        again = {r.id: tuple(r.at) for r in spark.range(n).select("id", sharding.shard_and_slot(F.col("id"), max(n, 1), 16, 5).alias("at")).collect()}
        assert all(again[r.row_number] == (r.shard, r.slot) for r in got)


def test_shuffle_leaves_no_order(spark):
    places = [r[0] for r in spark.range(2000).orderBy("id").select(sharding.permuted(F.col("id"), 2000)).collect()]
    assert sorted(places) == list(range(2000))
    assert 0.4 < sum(a < b for a, b in zip(places, places[1:])) / 1999 < 0.6


def test_fingerprints_follow_the_terms(spark):
    texts = invented(60, length=200)
    half = texts[0][:len(texts[0]) // 2] + texts[1][:len(texts[1]) // 2]
    texts += [texts[0], half] + odd_texts()
    docs = table(spark, texts)
    lexicon = fingerprints.fit_lexicon(docs, min_idf=0.1, max_idf=6)
    prints = [r.fingerprint for r in fingerprints.add_fingerprint(docs, lexicon).orderBy("doc_id").collect()]
    assert prints[0] == prints[60]
    assert prints[62] == prints[63] == prints[64]  # null, empty and blank
    assert len({tuple(p) for p in prints[:60]}) == 60
    pairs = spark.createDataFrame([(prints[0], prints[60]), (prints[0], prints[61]), (prints[0], prints[5])], "a array<long>, b array<long>")
    same, part, other = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and same > part > other


def test_lexicon_is_the_band(spark):
    docs = table(spark, ["common rare" if i == 0 else "common middle" if i < 5 else "common" for i in range(20)])
    lexicon = fingerprints.fit_lexicon(docs, min_idf=0.5, max_idf=2.5)
    assert lexicon.terms == (docs.select(F.xxhash64(F.lit("middle"))).first()[0],)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert license_scan.find_notices(empty).count() == 0
    assert fingerprints.add_fingerprint(empty, fingerprints.fit_lexicon(empty)).count() == 0
