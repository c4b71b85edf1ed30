"""Ranked documents agree with scoring every document for every query."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest

from batchwork.llm import ranked_search
from batchwork.llm.ranked_search import rank_documents, split_terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}
DOCS = "doc_id long, text string, query long, score string, terms int"


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, queries, k):
    """Every document scored for every query, with whole numbers."""
    found = [(i, terms_of(text)) for i, text in docs]
    documents, total = sum(1 for _, terms in found if terms), sum(len(terms) for _, terms in found)
    merged = {}
    for item, text in queries:
        merged.setdefault(item, set()).update(terms_of(text))
    holding = {term: sum(term in set(terms) for _, terms in found) for terms in merged.values() for term in terms}
    rows = []
    for item, wanted in merged.items():
        scores = []
        for i, terms in found:
            m = 10 + 90 * len(terms) * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                        * (1_000_000_000 * terms.count(term) // (1000 * terms.count(term) + 8 * m))
                        for term in wanted if term in terms)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        rows += [(item, rank, None if missing else i, -score)
                 for rank, (score, missing, i) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("block_terms, query_terms", [(1_000_000, 500_000), (40, 20)])
def test_ranks_match_scoring_everything(spark, monkeypatch, block_terms, query_terms):
    monkeypatch.setattr(ranked_search, "QUERY_TERMS", query_terms)
    monkeypatch.setattr(ranked_search, "FIRST_STEP", 2)
    draw = random.Random(7)
    # A few frequent words and many rare ones; repeated rows tie.  The last texts are odd on purpose.
    words = [f"w{min(int(draw.paretovariate(0.6)), 60)}" for _ in range(5000)]
    docs = [(i, " ".join(draw.sample(words, draw.randint(1, 30)))) for i in range(200)]
    docs += [(i + 200, text) for i, text in docs[:30]] + [
        (None, "w1 w2 w50"), (None, "w1 w2 w50"), (500, None), (501, ""), (502, " .,!"), (503, "W1-w2_W50"),
        (504, "Éa éa ÉA 漢字。w50"), (505, "w1 " * 5000)]
    queries = [(i, " ".join(draw.sample(words, draw.randint(1, 12)))) for i in range(25)]
    queries += [(25, None), (26, ""), (27, "nowhere"), (3, "w50 W9"), (None, "ÉA w50"), (None, "漢字。w50")]
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    table = spark.createDataFrame([(i, text, 1, "x", 2) for i, text in docs], DOCS).repartition(3)
    ranked = rank_documents(table, spark.createDataFrame(queries, "item_id long, text string"), k=5)
    assert sorted(map(tuple, ranked.collect()), key=str) == plain_ranks(docs, queries, 5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "word", 1, "x", 2)], DOCS)
    queries = spark.createDataFrame([(1, "word"), (2, None)], "item_id long, text string")
    assert [tuple(row)[:3] for row in rank_documents(docs, queries).collect()] == [(1, 1, 1)]
    assert rank_documents(docs.filter("doc_id > 1"), queries).collect() == []
    assert rank_documents(docs, queries.filter("item_id > 1")).collect() == []


def test_terms_end_at_the_borders_of_texts():
    texts = ["ab", "cd", None, "", " x1,Y ", "é", "É.", "漢字a"]
    terms, counts = split_terms(pa.array(["skipped", *texts]).slice(1))
    assert terms.to_pylist() == [term for text in texts for term in terms_of(text)]
    assert counts.tolist() == [len(terms_of(text)) for text in texts]
