"""Corpus operations against plain-Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from batchwork.llm.exact_duplicates import build_index, exact_duplicates
from batchwork.llm.language_id import identify_languages, learn_languages
from batchwork.llm.license_texts import BSD_2, ISC, MIT
from batchwork.llm.licenses import scan_licenses
from batchwork.llm.mixing import mix_sources, source_targets
from batchwork.llm.near_duplicates import _distinct_lists, _rare_values, near_duplicates, signatures
from batchwork.llm.packing import pack_pieces, packing_plan
from batchwork.llm.pieces import vocabulary
from batchwork.llm.quality_rules import Rule, judge_quality, rule_order
from batchwork.llm.site_quality import site_quality
from batchwork.llm.text import word_count
from batchwork.llm.token_counts import count_tokens
from batchwork.llm.tokens import TOKENIZER_FILE, token_pieces, tokenizer_path
from batchwork.llm.url_filter import filter_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, `group` string, length long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["the", "And", "of", "tree", "river", "é", "stone,", "ΟΔΟΣ", "x", "light", "wind", "grass."]
    base = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(6)]
    near = []
    for text in base:
        for edits in (1, 2, 6):
            parts = text.split(" ")
            for _ in range(edits):
                parts[draw.randrange(60)] = f"w{draw.random()}"
            near.append(" ".join(parts))
    return [*base, *near, base[0].upper(), base[1], base[1], None, None, "", " \n\t", "one", "One", "!!!", "long " * 30_000,
            "a b c d e " * 9, "line one\nline one\n\nline two\nLicensed under the MIT Licence.", "z" * 5_000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [(i, t, ("en", None, "fr")[i % 3], ("a", "b", None)[i % 3], None, 7, "g", 1) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall(lowered(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {i: new if x == old else x for i, x in label.items()}
    got = {tuple(r) for r in near_duplicates(docs, width=4).collect()}
    assert got == {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_texts_that_share_many_values_are_compared_once(spark):
    draw = random.Random(3)
    words = [f"w{draw.random()}" for _ in range(120)]
    copies = [(i, " ".join([*words[:100 - i], f"end{i}"])) for i in range(4)]
    signed = signatures(spark.createDataFrame([*copies, (9, "another text of its own")], "id long, text string"), 4, 64)
    lists = {}
    for row in _rare_values(signed, 64, 80).collect():
        lists.setdefault(row.value, []).append(row.id)
    members = [tuple(sorted(ids)) for ids in lists.values()]
    assert (0, 1, 2, 3) in members and len(members) == len(set(members))


def test_lists_with_other_members_stay(spark):
    lists = {1: [1, 2], 2: [2, 1], 3: [1, 2, 3], 4: [4], 5: [1, 1, 2], 6: [1, 4, 5, 8], 7: [1, 3, 6, 8], 8: [8, 6, 3, 1]}
    entries = spark.createDataFrame([(i, value) for value, ids in lists.items() for i in ids], "id long, value long")
    found = Counter(row.value for row in _distinct_lists(entries).collect())
    assert found == {value: len(lists[value]) for value in (1, 3, 5, 6, 7)}


def test_repeated_rows_and_rows_without_an_id_among_near_copies(docs):
    once = Counter(tuple(row) for row in near_duplicates(docs, width=4).collect())
    unnamed = docs.filter("doc_id < 3").withColumn("doc_id", F.lit(None).cast("long"))
    found = Counter(tuple(row) for row in near_duplicates(docs.unionByName(docs).unionByName(unnamed), width=4).collect())
    assert {row: n for row, n in found.items() if row[0] is not None} == {row: 2 * n for row, n in once.items()}
    assert sum(n for row, n in found.items() if row[0] is None and row[2:] == (None, True)) == 3


def test_exact_duplicates(docs, rows):
    groups = Counter(lowered(t) for _, t, *_ in rows)
    last = {lowered(t): i for i, t, *_ in rows}
    got = {tuple(r) for r in exact_duplicates(docs).collect()}
    assert got == {(i, last[lowered(t)], groups[lowered(t)], last[lowered(t)] == i,
                    hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t, *_ in rows}


def test_overfull_buckets_are_split(spark):
    texts = spark.range(900).select("id", (F.col("id") % 300).cast("string").alias("text"))
    cells, index = build_index(texts, bucket_entries=20, max_depth=8)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert sum(sizes) == 300 and max(sizes) <= 20 and len(sizes) < 64
    assert {r.bucket for r in cells.collect()} == {r.bucket for r in index.collect()}
    assert {(r.keep_id, r.group_size, r.chain) for r in index.collect()} == {(i, 3, 1) for i in range(600, 900)}


def test_mix_takes_each_source_near_its_target(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.element_at(F.array(
        F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("source"), (F.col("id") % 50).alias("n"))
    mix = mix_sources(docs, F.col("n"), F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("place") + 1))
    taken = mix.groupBy("source_size", "target").agg(F.sum(F.col("copies") * F.col("size")), F.max("copies")).collect()
    total = sum(r[0] for r in taken)
    assert sum(r[1] for r in taken) == pytest.approx(1.5 * total)
    assert all(abs(r[2] - r[1]) < 100 and r[3] <= 2 for r in taken)


def test_quality_counts(docs, rows):
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].n_symbols == len(re.findall("[#*$%&|<>]", text or ""))
        assert got[i].kept == (got[i].rejected_by is None)


def test_rules_that_reject_much_for_little_work_come_first(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 7)) for i in range(100)], "n int, text string").repartition(5)
    rules = {"never": Rule(F.col("n") < 0), "reads": Rule(F.col("n") >= 10, passes=1), "half": Rule(F.col("n") < 50),
             "null": Rule(F.lit(None).cast("boolean")), "most": Rule(F.col("n") >= 10)}
    for _ in range(2):
        assert rule_order(docs, rules) == ["most", "half", "reads", "never", "null"]
    assert rule_order(docs.filter("n > 100"), rules) == list(rules)
    found = judge_quality(docs.withColumn("rejected_by", F.lit(1)), rules={"all": Rule(F.col("n_words") >= 0)})
    assert {(row.rejected_by, row.kept) for row in found.collect()} == {("all", False)}


def test_pieces_round_trip_and_fill_sequences(docs, rows):
    size = 64
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    packed = pack_pieces(token_pieces(docs, size), size).toPandas()
    for i, text, *_ in rows:
        mine = packed[packed.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(mine.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= size


def test_patterns_pack_close_to_the_bound():
    histogram = np.random.default_rng(1).integers(0, 50, 257)
    histogram[0] = 0
    plan = packing_plan(histogram)
    bound = (histogram * np.arange(257)).sum() / 256
    assert plan[:, 2].max() + 1 >= bound and len(plan) and plan[:, 3].max() < 256


def test_languages_on_held_out_rows(spark):
    words = {"en": "the tree and river of stone", "fr": "le arbre et la rivière de pierre", "de": "der baum und fluss aus stein"}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choice(words[lang].split()) for _ in range(12)), lang)
            for i, lang in enumerate(list(words) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "12 !", "en")], "doc_id long, text string, lang string")
    languages, gain = learn_languages(docs.filter("doc_id < 60"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs.drop("lang"), languages, gain).collect()}
    assert got[900] == got[901] == ("und", 0.0)
    assert all(got[i][0] == lang and 0 <= got[i][1] <= 1 for i, _, lang in rows)


def test_language_from_the_longest_pieces(spark):
    pieces = vocabulary(tokenizer_path(None))
    long = sorted((p for p in pieces if re.fullmatch(b"[a-z]{8,} ", p)), key=len)
    chosen = [long[0], long[len(long) // 2], long[-1]]
    gain = np.full((len(pieces), 2), -12.0)
    gain[[pieces.index(p) for p in chosen], 1] = -1.0
    docs = spark.createDataFrame([(i, p.decode()) for i, p in enumerate(chosen)], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(docs, ["a", "b"], gain).orderBy("doc_id").collect()] == ["b"] * 3


def test_licences_urls_tokens_and_sites(spark, docs, rows):
    assert [r.doc_id for r in scan_licenses(docs).filter(F.array_contains("notices", "MIT")).collect()] == [
        i for i, t, *_ in rows if "Licensed" in (t or "")]
    pages = spark.createDataFrame([(1, "http://A.example.org/en/12?x"), (2, None), (3, "http://b.org?/x"), (4, "x")],
                                  "page_id long, url string")
    rules = [("org", "/", "allow"), ("example.org", "/en/1", "block")]
    assert {tuple(r) for r in filter_urls(pages, rules).collect()} == {
        (1, "a.example.org", "/en/12", "example.org/en/1", "block"), (2, "", "", None, "allow"),
        (3, "b.org", "", None, "allow"), (4, "", "", None, "allow")}
    counts = {r.doc_id: (r.n_pre_tokens, r.n_tokens) for r in count_tokens(docs).collect()}
    assert len(counts) == len(rows) and all(a <= b for a, b in counts.values())
    labels = spark.createDataFrame([(0, 1), (1, 1), (None, 1), (28, 0), (29, None)], "doc_id long, quality int")
    assert site_quality(docs, labels).count() == len(rows)


def test_whole_licences_despite_spelling_and_copyright_lines(spark):
    altered = ISC.upper().replace("MERCHANTABILITY", "merchantibility").replace(",", " ;")
    given = {1: f"ISC Licence\n\n  (c) 2020 A. Name\n{altered}", 2: f"{ISC}\nвсе copyright", 3: f"{ISC} and more",
             4: "Licenced under CC BY 4.0\r\nLicensed under the ISC license", 5: "*" * 50_000, 6: None}
    docs = spark.createDataFrame(list(given.items()), "doc_id long, text string")
    assert {r.doc_id: (r.license, r.notices) for r in scan_licenses(docs).collect()} == {
        1: ("ISC", []), 2: (None, []), 3: (None, []), 4: (None, ["CC-BY-4.0", "ISC"]), 5: (None, []), 6: (None, [])}


def wrapped(text: str) -> list[str]:
    """``text`` on one line and wrapped at many widths, by paragraph and as a whole."""
    paragraphs = text.split("\n\n")
    return [" ".join(text.split()), *(
        "\n\n".join(textwrap.fill(" ".join(part.split()), width, break_long_words=False) for part in parts)
        for width in range(30, 121, 3) for parts in (paragraphs, [text]))]


def test_whole_licences_in_any_line_breaks(spark):
    # The copyright holders are made up for the test.
    heads = ["", "Copyright (c) 2020 A. Name\n\n", "Copyright A. Name and others\n\n", "(c) A. Name\n\n",
             "© 2019, 2021 The Long Name of a Company and Its Partners, Inc. <info@example.org>\n\n"]
    given = [(name, text) for name, body in (("MIT", MIT), ("ISC", ISC), ("BSD-2-Clause", BSD_2))
             for head in heads for text in wrapped(head + body)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(given)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in scan_licenses(docs).collect()}
    assert [(name, text) for i, (name, text) in enumerate(given) if found[i] != name] == []


LICENSE_FILES = "/usr/share/common-licenses"


@pytest.mark.skipif(not os.path.isdir(LICENSE_FILES), reason="the system has no licence texts")
def test_full_texts_of_longer_licences(spark):
    names = {"Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0",
             "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
             "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
    given = []
    for file, name in names.items():
        if os.path.exists(path := os.path.join(LICENSE_FILES, file)):
            with open(path, encoding="utf-8") as opened:
                text = opened.read()
            filled = text.replace("[yyyy] [name of copyright owner]", "2020 A. Name")
            given += [(name, text), (name, filled), *((name, form) for form in wrapped(text)[::10])]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(given)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in scan_licenses(docs).collect()}
    assert [(name, text[:200]) for i, (name, text) in enumerate(given) if found[i] != name] == []


def test_notices_of_reserved_rights_and_file_headers(spark):
    # The copyright holder is made up for the test.
    text = """All rights reserved.
# Copyright 2020 A. Name
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert scan_licenses(docs).first().notices == ["Apache-2.0", "LicenseRef-All-Rights-Reserved"]


def test_pipeline_on_odd_and_empty_documents(spark, docs, odd_dir):
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            given = stage(spark, given, odd_dir)
        assert given.columns[0] == "doc_id" and given.count() >= 0


def test_mix_takes_rows_without_id(spark):
    rows = [(None if i % 2 else i, f"text {i} of four words", "en", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    taken = Counter(r.text for r in corpus_pipeline.mixed(spark, docs, "").collect())
    # One source is taken one and a half times, so every row comes once or twice.
    assert set(taken) == {text for _, text, *_ in rows} and set(taken.values()) == {1, 2}
    assert abs(sum(taken.values()) - 60) <= 1


def plain_targets(sizes, weights):
    """Shares 150% of all sizes by weight; what exceeds twice a source's size is shared out again."""
    left, full = Fraction(3 * sum(sizes), 2), set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in full]
        level = left / sum(weights[i] for i in rest) if rest else 0
        over = [i for i in rest if level * weights[i] > 2 * sizes[i]]
        if not over:
            return [2.0 * sizes[i] if i in full else float(level * weights[i]) for i in range(len(sizes))]
        full.update(over)
        left -= sum(2 * sizes[i] for i in over)


def test_targets_match_sharing_step_by_step(spark):
    draw = random.Random(11)
    cases = [[300, 100, 200], [0, 0, 0], [5], [100, 0, 100], [3, 1, 2, 3, 1, 2], [1, 1000, 10]]
    cases += [[draw.choice([0, 1, 2, 3, 60, 100, 900]) for _ in range(draw.randint(1, 7))] for _ in range(12)]
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("place") % 3 + 1)
    for sizes in cases:
        table = spark.createDataFrame([(f"s{i}", size) for i, size in enumerate(sizes)], "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table.coalesce(1), weight).collect()}
        expected = plain_targets(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))])
        assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected), sizes


def test_small_sources_come_near_their_targets(spark):
    draw = random.Random(2)
    rows = [(i, "ab"[i % 2], int(draw.paretovariate(1.5) * 50)) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mix = mix_sources(docs, F.col("n"), F.lit(1) + F.col("place")).collect()
    for target in {r.target for r in mix}:
        taken = sum(r.size * r.copies for r in mix if r.target == target)
        assert abs(taken - target) <= max(r.size for r in mix if r.target == target) / 2
    assert {r.copies for r in mix} <= {0, 1, 2}


def test_signs_for_numbers_are_no_letters(spark):
    given = ["½ ²", "Ⅷ 7", "x² and ½", None, "12", "語"]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    gain = np.full((len(vocabulary(tokenizer_path(None))), 1), -5.0)
    assert [r.lang_pred for r in identify_languages(docs, ["en"], gain).orderBy("doc_id").collect()] == [
        "und", "und", "en", "und", "und", "en"]


def test_licences_belong_to_their_own_row(spark):
    docs = spark.createDataFrame([(None, "plain text"), (None, MIT), (1, ISC), (1, "other text"), (1, ISC)],
                                 "doc_id long, text string")
    assert Counter((r.doc_id, r.license) for r in scan_licenses(docs).collect()) == {
        (None, None): 1, (None, "MIT"): 1, (1, "ISC"): 2, (1, None): 1}


def test_copyright_statements_of_any_length(spark):
    # The copyright holders are made up for the test.
    given = [f"Copyright (c) 2020 {sep.join(f'Name{i} Surname{i}' for i in range(count))}\n\n{MIT}"
             for count in (1, 12, 3000) for sep in (", ", ",\n")]
    given += [text.replace("\n\n", "\n", 1) for text in given]
    docs = spark.createDataFrame(list(enumerate(given)), "doc_id long, text string")
    assert [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()] == ["MIT"] * len(given)


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, f"text {i}", "a", 7, 8, 9, 10, 11) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int, copies int, number int, row int, doc int")
    mixed = corpus_pipeline.mixed(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r) for r in mixed.collect()} == set(rows)
