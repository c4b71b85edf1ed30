"""URL rules, token counts and site quality against plain Python, on rows made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from batchwork.llm.pieces import vocabulary
from batchwork.llm.site_quality import site_quality
from batchwork.llm.token_counts import LONGEST_PIECE, PRE_TOKEN, RANK_OFFSET, count_tokens
from batchwork.llm.tokens import tokenizer_path
from batchwork.llm.url_filter import BLOCKED_HOST_WORDS, filter_urls

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/x/y", "block"),
         ("casino.com", "", "allow"), ("com", "/x", "block"), ("com", "/x//", "allow"), ("a.org", "/É/ü", "block"),
         ("org/x", "/", "block"), ("m", "/x/y/z/", "block")]


def plain_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = parts.groups() if parts else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    fitting = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules
               if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
    if fitting:
        return host, path, *max(fitting)[2:]
    return host, path, None, "block" if set(re.split("[.-]", host)) & set(BLOCKED_HOST_WORDS) else "allow"


def test_url_rules_match_a_plain_search(spark):
    draw = random.Random(6)
    hosts = ["org", "A.org", "b.a.org", "xa.org", "a.org.", "casino.com", "my-casino.com", "com", "casinos.net", "casino-x.net", "",
             "É.org", "user@a.org", "a.org:80", "place.m", "org/x"]
    urls = [f"{draw.choice(['http', 'x', ''])}://{draw.choice(hosts)}" + "".join(
        draw.choice(["/", "x", "y", "É", "ü", "?", "#", "/x", "/x/y", "://"]) for _ in range(draw.randrange(7))) for _ in range(600)]
    urls += [None, "", "a.org/x/", "http:/a.org/", "://", "h://a.org/x/y" + "/z" * 5000, "h://a.org/\nx", *urls[:20]]
    pages = spark.createDataFrame([(i if i % 9 else None, url, "r") for i, url in enumerate(urls)],
                                  "page_id long, url string, rule string")
    for rules in (RULES, RULES[:1]):
        found = sorted(map(tuple, filter_urls(pages, rules).collect()), key=repr)
        assert found == sorted(((i if i % 9 else None, *plain_verdict(url, rules)) for i, url in enumerate(urls)), key=repr)
    assert filter_urls(pages.limit(0), RULES).count() == 0


@pytest.fixture(scope="module")
def pieces() -> dict[bytes, int]:
    return {piece: i for i, piece in enumerate(vocabulary(tokenizer_path(None))) if len(piece) <= LONGEST_PIECE}


def plain_tokens(word: str, pieces: dict[bytes, int], gain: np.ndarray) -> int:
    """Tokens of the likeliest way to cut ``word``, trying every piece at every place."""
    data = word.encode() + b" "
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        ways = [(best[start][0] + gain[pieces[data[start:end]]], best[start][1] - 1)
                for start in range(max(0, end - LONGEST_PIECE), end) if data[start:end] in pieces]
        best.append(max(ways, default=(-np.inf, 0)))
    return -best[-1][1]


def test_token_counts_match_a_plain_search(spark, pieces):
    texts = ["The quick brown fox isn't here, it's THERE.", "Antidisestablishmentarianism 2029 rocks!!! ... ", None, "", " \n\t",
             "naïve café ΟΔΟΣ 東京 🙂🙂 _x_ a_b", "we'll they've x'y ''s", "z" * 300, "internationalization " * 50, "a\u00a0b\u2003c"]
    gain = -np.log(np.arange(len(vocabulary(tokenizer_path(None)))) + RANK_OFFSET)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate([*texts, texts[0]])], "doc_id long, text string, n_tokens int")
    found = {row.doc_id: (row.n_pre_tokens, row.n_tokens) for row in count_tokens(docs).collect()}
    for i, text in enumerate([*texts, texts[0]]):
        words = [word for chunk in re.split(r"[\x20\x09-\x0D]+", text or "") for word in PRE_TOKEN.findall(chunk.lower())]
        assert found[i] == (len(words), sum(plain_tokens(word, pieces, gain) for word in words)), text
    assert count_tokens(docs.limit(0)).count() == 0


def test_quality_of_unseen_documents_is_learned_from_words_and_sites(spark):
    draw = random.Random(2)
    # Both kinds are written alike; only their words, and for short texts their sites, tell them apart.
    words = {good: [f"{'qz'[good]}{draw.choice('aeiou')}{draw.choice('bdfglm')}{draw.choice('aeiou')}" for _ in range(60)]
             for good in (0, 1)}
    rows, truth = [], {}
    for i in range(600):
        truth[i] = good = draw.randrange(2)
        site = f"site{draw.randrange(4) * 2 + good}"
        own = draw.choices(words[good], k=20) if i % 5 else []
        rows.append((i, " ".join(own + draw.choices(["stone", "river", "light"], k=8)), "en", site, -1.0))
    rows += [(None, "no id", None, None, 0.0), (600, None, None, "site0", 0.0), (601, "", "en", None, 0.0), (601, "", "en", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, evidence double")
    labels = spark.createDataFrame([(i, truth[i]) for i in truth if i % 3] + [(None, 1), (601, None), (9999, 0)], "doc_id long, quality int")
    found = site_quality(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= row.quality <= 1 for row in found)
    unseen = [row.kept == bool(truth[row.doc_id]) for row in found if row.doc_id in truth and row.doc_id % 3 == 0]
    assert len(unseen) == 200 and np.mean(unseen) > 0.95
    untold = site_quality(docs, labels.limit(0)).collect()
    assert {(row.quality, row.kept) for row in untold} == {(0.5, True)}
    assert site_quality(docs.limit(0), labels).count() == 0
