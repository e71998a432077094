"""Infilling, exact vector search and the conversation trie against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taskpulse.llm import infilling, nearest, prefixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["", None, "abc", "é€😀 x  y", "  lead two  ", " ", "word " * 5000, "a", "\n\n", "x" * 70000, "end"]


@pytest.mark.parametrize("words", [False, True])
def test_skip_list_finds_every_rank(words):
    units, draw = infilling.text_units(pa.array(TEXTS), words), np.random.default_rng(0)
    starts = []
    for text in (t or "" for t in TEXTS):
        found = [m.start() for m in WORD.finditer(text)] if words else range(1, len(text) + 1)
        starts.append(([0, *found[1:]] if words else [0, *found][:-1]) if text else [])
    assert units.count.tolist() == list(map(len, starts)) and len(units.lanes) > 2
    for _ in range(200):
        ranks = [draw.integers(0, len(s) + 1) for s in starts]
        assert units.places(np.array(ranks)).tolist() == [[*s, len(t or "")][r] for s, t, r in zip(starts, TEXTS, ranks)]


def test_infilled_texts_are_cut_by_their_id_and_restored(docs, none, rows):
    found = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    texts, forms = {r[0]: r[1] or "" for r in rows}, defaultdict(int)
    for row in found:
        text, digest = texts[row["doc_id"]], hashlib.sha256(f"1:{row['doc_id']}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "plain" if not text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        want = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        assert (row["n"], row["form"], row["output"], row["back"]) == (len(text), form, want[form], text)
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if form == "plain" else (a, b - a))
        forms[form] += 1
    assert len(found) == len(rows) and min(forms[f] for f in ("plain", "psm", "spm")) > 0 and infilling.fill_in_middle(none).isEmpty()


def test_texts_with_marks_stay_plain(spark):
    # Made up for the test: marks, and pieces of marks around every cut.
    texts = ["a <P> b", "<M>", "<<S>>", *["<" * 9 + "S" * 9, "<S", "S>", "P>" * 9] * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = infilling.fill_in_middle(docs, percent=100).withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert all(r["back"] == texts[r["doc_id"]] and (r["form"] == "plain") == (r["doc_id"] < 3) for r in found)


def nearest_by_hand(vectors: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int]]:
    score = {i: sum(a * b for a, b in zip(v, vectors[query])) for i, v in vectors.items() if i != query and len(v) == len(vectors[query])}
    return [(i, score[i]) for i in sorted(score, key=lambda i: (-score[i], i))[:k]]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 64)
    monkeypatch.setattr(nearest, "HELD", 64)
    draw = random.Random(5)
    rows = [(i, [draw.choice([0.0, 0.25, -1.0, 3.1]) for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, [1.0, 1.0, 1.0, 1.0]) for i in range(90)] + [(2000, [1.0]), (2005, [2.0]), (2010, [2e15, 3.0]), (2015, [1e15, 1.0])]
    odd = [(3000, None), (3005, [1.0, None, 1.0, 1.0]), (3010, [float("nan"), 1.0, 1.0, 1.0]), (3015, [float("inf"), 1.0, 1.0, 1.0]), (None, [1.0] * 4)]
    vectors = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows}
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash")).repartition(3)
    found = defaultdict(list)
    for r in nearest.top_matches(df, F.col("vec_id") % 5 == 0, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    large = 2**63 - 1
    want = {q: [(i, min(s, large)) for i, s in nearest_by_hand(vectors, q, 5)] for q in vectors if q % 5 == 0}
    assert dict(found) == want and found[2000] == [(2005, 2**17)]
    assert nearest.top_matches(df.limit(0), F.col("vec_id") % 5 == 0).isEmpty()


def test_search_stops_before_the_end_of_the_lists():
    draw = np.random.default_rng(1)
    rows, queries = (np.floor(draw.pareto(1.2, (n, 8)) * 5).astype(np.int64) for n in (20000, 30))
    best = nearest.BestMatches(np.arange(-30, 0), queries, 5)
    for k in range(0, 20000, 5000):
        best.search(np.arange(k, k + 5000), rows[k:k + 5000])
    for query, match in zip(queries, best.match):
        assert match.tolist() == np.lexsort((np.arange(20000), -(rows @ query)))[:5].tolist()
    assert best.read < 0.3 * 30 * 20000


def trie_by_hand(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    saved, leaves = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below[node])
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        if node:
            below[node[:-1]].append(node)
    ends = {n: ",".join(str(c) for c in sorted(m) if len(convs[c]) == len(n)) for n, m in members.items()}
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n],
             hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_has_every_prefix(spark, seed):
    draw = random.Random(seed)
    convs = {c: [(draw.choice("ua"), draw.choice(["", "a", "a b", "c  d\ne"])) for _ in range(draw.choice([0, 0, 1, 2, 3, 9]))] for c in range(-5, 300)}
    convs |= {c: convs[7] for c in range(300, 500)}  # a third are copies
    rows = [(c, None if i == 0 else i, role or None, text or None, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string").repartition(3)
    names = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = prefixes.prefix_trie(df, names).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == trie_by_hand(convs)


def test_trie_of_odd_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefixes.prefix_trie(empty).isEmpty()
    rows = [(1, 0, "u", "hi"), (1, 0, "u", "hi"), (None, 0, "u", "hi")]
    found = prefixes.prefix_trie(spark.createDataFrame(rows, empty.schema)).collect()
    assert set(map(tuple, found)) == trie_by_hand({1: [("u", "hi"), ("u", "hi")]})
