"""The importance draw against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from rentscope.llm import importance_sampling
from tests.llm.helpers import SCHEMA, invented, odd_texts, table

BUCKETS = 500


def _buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    features = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in features]


def _expected(texts, target, percent, least_words):
    s, t = Counter(), Counter()
    for text in texts:
        s.update(_buckets(text)[1])
    for text in target:
        t.update(_buckets(text)[1])
    ratio = [(t[b] + 1.0) * (s.total() + BUCKETS) / ((s[b] + 1.0) * (t.total() + BUCKETS)) for b in range(BUCKETS)]
    gains = [math.floor(1000 * math.log(r)) for r in ratio]
    rows = {}
    for i, text in enumerate(texts):
        n_words, found = _buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows[i] = [n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
    ranked = sorted((i for i in rows if rows[i][0] >= least_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(ranked[:len(ranked) * percent // 100], 1):
        rows[i][4] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_draw_equals_plain_python(spark):
    # Lines that many texts share, blank lines, lines without words and single-word lines, made up for the test.
    lined = ["Shared menu line\n" + t + "\n\n ... \nlast\nÉcole KK\n" for t in invented(40, length=60)]
    texts = odd_texts() + lined + ["\n", "\n\na\n", "one\ntwo\nthree\n\nfour"] + lined[:3]
    target = [*invented(5, seed=1), None, ""]
    sample = importance_sampling.importance_sample(
        table(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, buckets=BUCKETS)
    got = {r.doc_id: (r.n_words, r.n_features, r.weight, r.score, r["rank"]) for r in sample.collect()}
    assert got == _expected(texts, target, 30, 5)


def test_target_like_texts_are_drawn_more_often(spark):
    near, far = invented(100, seed=2, letters="abcde"), invented(300, seed=3, letters="vwxyz")
    docs = table(spark, near + far)
    target = spark.createDataFrame([(t,) for t in invented(30, seed=2, letters="abcde")], "text string")
    drawn = importance_sampling.drawn_documents(docs, importance_sampling.importance_sample(docs, target, 25, 5))
    assert drawn.columns == docs.columns
    # A quarter of the documents is like the target; chance alone gives 25 of 100, give or take 4.
    assert drawn.count() == 100 and drawn.filter("doc_id < 100").count() > 40


def test_empty_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = table(spark, ["a word or two"])
    assert importance_sampling.importance_sample(none, some).count() == 0
    twice = importance_sampling.importance_sample(some.union(some), none, 50, 1).collect()
    assert sorted(r["rank"] or 0 for r in twice) == [0, 1]
