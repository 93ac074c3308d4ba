"""Repeated passages, ranked search and the filter audit against brute force, on small rows made here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from field_telemetry.llm import filter_audit, ranked_search, repeated_spans

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def documents(spark):
    """Shared passages at edges and in the middle, copies, few different words, nulls, repeated ids and rows."""
    rng = random.Random(3)
    passages = [sentence(rng, n) for n in (12, 13, 14, 40, 90)]
    texts = []
    for i in range(120):
        parts = [sentence(rng, rng.randrange(0, 60)), rng.choice(passages), sentence(rng, rng.randrange(0, 30))]
        texts.append(rng.choice(" \n\t").join(w for p in rng.sample(parts, rng.randrange(1, 4)) for w in p))
    texts += [texts[5], texts[7].upper(), "a " * 40, "a " * 90, "a b " * 30, None, "", "é ü x " * 15, "É, don't! 50% " * 20,
              " ".join(sentence(rng, 6000, 9))]
    rows = [(i * 7 % 977, t, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (rows[9][0], rows[40][1], "s1", "y"), (None, texts[5], None, None), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start string").repartition(4)


def kept_words(rows) -> Counter:
    runs, found = {}, Counter()
    for r in rows:
        words = SPACE.findall(r["text"] or "")
        for i in range(len(words) - 12):
            if r["doc_id"] is not None:
                run = tuple(words[i:i + 13])
                runs[run] = min(runs.get(run, r["doc_id"]), r["doc_id"])
    for r in rows:
        words = SPACE.findall(r["text"] or "")
        gone = set()
        for i in range(len(words) - 12):
            if r["doc_id"] is not None and runs[tuple(words[i:i + 13])] < r["doc_id"]:
                gone |= set(range(i, i + 13))
        found[r["doc_id"], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return found


@pytest.mark.parametrize("pieces", [3, 300_000])
def test_repeated_words_equal_brute_force(documents, monkeypatch, pieces):
    monkeypatch.setattr(repeated_spans, "MAX_PIECES", pieces)
    assert Counter(map(tuple, repeated_spans.without_repeats(documents).collect())) == kept_words(documents.collect())


def test_spans_name_a_source_with_the_same_words(documents):
    texts = defaultdict(list)
    for r in documents.collect():
        texts[r["doc_id"]].append(SPACE.findall(r["text"] or ""))
    spans = repeated_spans.repeated_spans(documents).collect()
    assert max(s["until"] - s["start"] for s in spans) >= 90
    for s in spans:
        size = s["until"] - s["start"]
        assert s["source_id"] < s["doc_id"] and size >= 13
        copies, sources = ({tuple(t[at:at + size]) for t in texts[d]} for d, at in
                           ((s["doc_id"], s["start"]), (s["source_id"], s["source_start"])))
        assert copies & sources
    assert repeated_spans.without_repeats(documents.limit(0)).count() == 0


def test_ranking_equals_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 530)
    monkeypatch.setattr(ranked_search, "RANGE_DOCS", 4)
    queries = [(1, "W1 w2, w2 w3-w300!"), (2, "nothing like it"), (3, None), (4, "É don't 50"), (4, " ".join(f"w{i}" for i in range(200)))]
    asked = spark.createDataFrame(queries, "item_id int, text string")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    rows = [(r["doc_id"], Counter(terms(r["text"]))) for r in documents.collect()]
    held = Counter(t for _, counts in rows for t in counts)
    n, total = sum(bool(c) for _, c in rows), sum(sum(c.values()) for _, c in rows)
    want = Counter()
    for item, text in queries:
        scores = []
        for doc, counts in rows:
            m = 25 + 75 * sum(counts.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms(text) if t in counts)
            if score and doc is not None:
                scores.append((-score, doc))
        want.update((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1))
    assert Counter(map(tuple, ranked_search.rank_documents(documents, asked).collect())) == want
    assert ranked_search.rank_documents(documents.limit(0), asked).count() == 0
    assert ranked_search.rank_documents(documents, asked.limit(0)).count() == 0


def test_filter_audit_equals_brute_force(spark, documents):
    rows = documents.collect()
    labels = [(r["doc_id"], i % 2, int(i % 3 == 0)) for i, r in enumerate(rows[:60]) if r["doc_id"] is not None]
    quality, toxic = ({d for d, *v in labels if v[k] == 1} for k in (0, 1))
    first = {}
    for r in rows:
        if r["doc_id"] is not None:
            first[r["text"] or ""] = min(first.get(r["text"] or "", r["doc_id"]), r["doc_id"])
    fails = []
    for r in rows:
        text = r["text"] or ""
        words = SPACE.findall(text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": r["doc_id"] is not None and first[text] < r["doc_id"]}
        fails.append((r["source"] or "", r["doc_id"], {k for k, failed in tests.items() if failed}))
    want, shapley = {}, Counter()
    for part in {p for p, _, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(d, f) for p, d, f in fails if p == part]
            for step, name in enumerate(order, 1):
                gone = [d for d, f in left if name in f]
                left = [(d, f) for d, f in left if name not in f]
                own = [f for p, _, f in fails if p == part and name in f]
                want[part, "".join(order), step] = (len(left), len(gone), len(own) - len(gone), sum(len(f) == 1 for f in own),
                                                    sum(d in quality for d in gone), sum(d in toxic for d in gone))
                shapley[part, name] += len(gone)
    found = filter_audit.audit_filters(documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:-1] for r in found} == want and len(found) == len(want)
    assert all(r["shapley"] == shapley[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
