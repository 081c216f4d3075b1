"""Token ids, packed sequences and the token store against the tokenizer library itself."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentscope.llm import packing, token_store, word_table
from rentscope.llm.token_ids import default_tokenizer
from tests.llm.helpers import SCHEMA, invented, odd_texts, table


@pytest.fixture(scope="module")
def texts():
    return odd_texts() + invented(40) + ["It's I'LL don't a.b,c!! ---- 你好 😀 Straße ΣΑΣ x́y", "ÀÉ. ß ÿ × ÷ µ ª º ² \x1f q\xa0w"]


@pytest.fixture(scope="module")
def expected(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def _ids(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_word_table_equals_the_library(spark, texts, expected):
    coded = word_table.encode_documents(table(spark, texts).repartition(3), default_tokenizer())
    rows = coded.withColumn("text", word_table.decode_ids(F.col("ids"), default_tokenizer())).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert _ids(r.ids) == expected[r.doc_id]
        assert r.text == tokenizer.decode(expected[r.doc_id], skip_special_tokens=False)


def test_packing_places_every_token_once(spark, texts, expected):
    pieces = packing.pack_documents(table(spark, texts), default_tokenizer(), window=128).collect()
    for doc, own in itertools.groupby(sorted(pieces, key=lambda p: (p.doc_id, p.start)), key=lambda p: p.doc_id):
        own = list(own)
        assert [i for p in own for i in _ids(p.ids)] == expected[doc] + [1]
        assert all(p.doc_tokens == len(expected[doc]) + 1 and p.length == len(_ids(p.ids)) for p in own)
        assert [p.start for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
    assert {p.doc_id for p in pieces} == set(range(len(texts)))
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        own = list(own)
        assert [p.offset for p in own] == [0, *itertools.accumulate(p.length for p in own)][:-1]
        assert sum(p.length for p in own) <= 128


def test_cuts_are_the_cheapest(spark):
    rng = np.random.default_rng(3)
    window = 16
    for _ in range(30):
        bounds = np.cumsum(rng.integers(1, 8, 12))
        docs = np.unique(np.append(rng.choice(bounds, 4, replace=False), bounds[-1]))
        sentences = np.setdiff1d(bounds, docs)

        def cost(cuts):
            sizes = np.diff(cuts)
            if (sizes > window).any():
                return np.inf
            padding = sum(0 if n & (n - 1) == 0 else window - n for n in sizes.tolist())
            return padding + packing.SENTENCE_PENALTY * np.isin(cuts[1:], sentences).sum()

        every = min(cost(np.array([0, *some, bounds[-1]])) for k in range(len(bounds)) for some in itertools.combinations(bounds[:-1], k))
        assert cost(packing.choose_cuts(docs, sentences, window)) == every


def test_codes_give_any_token(spark):
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(0, 2**k, 3000) for k in (3, 8, 9, 16, 17, 32)]).astype(np.uint32)
    rng.shuffle(ids)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert [token_store.token_at(levels, i) for i in range(0, len(ids), 7)] == ids[::7].tolist()
    assert len(token_store.decode_levels(token_store.encode_levels(ids[:0]))) == 0


def test_store_reads_back_in_order(spark, scratch, texts, expected):
    path = scratch.path("tokens")
    token_store.write_store(table(spark, texts).repartition(4), path, default_tokenizer())
    rows = sorted(token_store.read_documents(spark, path).collect())
    assert [_ids(r.ids) for r in rows] == [e + [1] for e in expected]
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    stream = [i for e in expected for i in [*e, 1]]
    wanted = spark.range(0, len(stream), 501).withColumnRenamed("id", "position")
    found = token_store.tokens_at(spark, path, wanted).collect()
    assert sorted(map(tuple, found)) == [(p, stream[p]) for p in range(0, len(stream), 501)]


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0
    assert word_table.encode_documents(empty, default_tokenizer()).count() == 0
    token_store.write_store(empty, scratch.path("none"), default_tokenizer())
    assert token_store.read_documents(spark, scratch.path("none")).count() == 0
