"""Quality, language, rules, near-duplicates and the pipeline."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentscope.llm import language, near_duplicates, quality_classifier, quality_rules, queries
from rentscope.llm.text_statistics import NAMES, text_statistics
from rentscope.llm.token_ids import stretches
from tests.llm.helpers import SCHEMA, invented, odd_texts, table, words_of


def test_statistics_equal_plain_counting():
    texts = odd_texts() + invented(20) + [" \n\n a\n a\n", "x y z x y z", "a\x1fb c\x0bd é", "l #1\nl #1\nm|\nl #1", "p p p p"]
    got = text_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words, lines, seen, covered = words_of(text), 0, set(), set()
        for line in (text or "").split("\n"):
            lines += bool(words_of(line)) and line in seen
            seen.add(line)
        runs: dict[tuple, list[int]] = {}
        for k in range(len(words) - 2):
            runs.setdefault(tuple(words[k:k + 3]), []).append(k)
        for places in runs.values():
            if len(places) > 1:
                covered |= {k + j for k in places for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(covered))
        assert tuple(int(got[name][i]) for name in NAMES[:5]) == want, text


def test_stretches_cover_all_texts_and_stay_small():
    texts = pa.array(["a" * n for n in (10, 0, 5000, 30, 900, 900, 20)] + [None, "b"] * 50)
    found = stretches(texts, 1000)
    assert [i for first, n in found for i in range(first, first + n)] == list(range(len(texts)))
    for first, n in found:
        assert sum(len(t or "") for t in texts[first + 1:first + n].to_pylist()) <= 1000
    assert stretches(texts[:0]) == []


def test_quality_model_finds_held_out_junk(spark, data_root):
    rows = queries.quality_scores(spark, f"{data_root}/sf0.01").filter("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", "quality")
    right = rows.join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_model_without_positives(spark):
    docs = table(spark, odd_texts()).select("doc_id", "text")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, quality int")
    rows = quality_classifier.training_rows(docs, labels)
    model = quality_classifier.fit_quality_model(rows)
    assert {r[0] for r in rows.select(quality_classifier.score_features(F.col("features"), model)).collect()} == {0.5}


def test_languages_are_told_apart(spark, data_root):
    rows = queries.language_predictions(spark, f"{data_root}/sf0.01").filter("held_out")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert rows.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    docs = table(spark, odd_texts() + ["123 !!", "abc"])
    got = language.predict_language(docs, language.fit_language_model(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["xx"] * 7 + ["und", "xx"]
    assert all(0 <= r.score <= 1 for r in got) and got[0].source == "s"
    unlearned = language.fit_language_model(docs.filter("false"))
    assert {r.lang_pred for r in language.predict_language(docs, unlearned).collect()} == {"und"}


def test_rules_flag_what_is_unusual_in_a_group(spark):
    texts = invented(300, length=200)
    texts[7] = " ".join(w + "***" for w in texts[7].split())
    texts[8] = texts[8].upper()
    docs = table(spark, texts + odd_texts())
    flagged = {r.doc_id for r in quality_rules.flag_outliers(docs).filter("outlier").collect()}
    assert {7, 8} <= flagged and len(flagged - {7, 8}) <= len(odd_texts())
    assert quality_rules.flag_outliers(docs).count() == docs.count()


def test_rules_judge_small_groups_by_all_rows_of_their_language(spark):
    """Symbol-laden texts, made up for the test, are alone in their source or language."""
    texts = invented(302, length=200)
    junk = " ".join(w + "***" for w in texts[0].split())
    rows = [(i, t, "xx", "large") for i, t in enumerate(texts[:300])]
    rows += [(300, junk, "xx", "rare"), (301, texts[300], "xx", "usual"), (302, junk, "yy", "large"), (303, texts[301], "zz", "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r.outlier for r in quality_rules.flag_outliers(docs).collect()}
    assert len(found) == 304 and [found[i] for i in range(300, 304)] == [True, False, True, False]


def _components(texts):
    """Brute force over all pairs."""
    sets = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize("edits", [1, 3])
def test_near_duplicates_equal_brute_force(spark, edits):
    rng = random.Random(edits)
    texts = invented(30, length=300) + odd_texts()
    for base in texts[:6]:
        for _ in range(14):  # more copies than a small band compares with one another
            words = base.split()
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            texts.append(" ".join(words))
    rows = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == _components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_without_a_common_original(spark):
    """Each text lacks other parts of a pool, so a text is like a few others and just unlike the rest."""
    rng = random.Random(2)
    parts = [" ".join(f"w{rng.random()}" for _ in range(15)) for _ in range(40)]
    texts = [" ".join(parts[i] for i in sorted(rng.sample(range(40), 32))) for _ in range(200)]
    want = _components(texts)
    assert len({root for _, root in want}) == 149
    rows = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert quality_rules.flag_outliers(empty).count() == 0
    assert language.predict_language(empty, language.fit_language_model(empty)).count() == 0


def test_pipeline_keeps_clean_documents_only_once(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns
        assert 0.7 * before.count() < docs.count() <= before.count()
    assert docs.join(labels.filter("quality = 0"), "doc_id").count() == 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
