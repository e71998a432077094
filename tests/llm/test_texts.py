"""Operators on texts against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from taskpulse.llm import archives, fingerprints, mixing, quality, repeats, rules, shared, similarity
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_fingerprints_contain_what_texts_share(docs, none, rows):
    found = {r["doc_id"]: r for r in fingerprints.edit_resistance(docs).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    keys = sorted(texts)
    for key, after in zip(keys, keys[1:] + keys[:1]):
        text, cut = texts[key], len(texts[key]) // 4
        edited = text[:len(text) - cut] + texts[after][:cut]
        assert found[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[5]["fingerprint"] == found[8]["fingerprint"] and found[5]["near_next"] == 1
    assert 0.6 < found[44]["near_edited"] < 0.9 and found[44]["near_next"] == 0
    assert fingerprints.edit_resistance(none).isEmpty()


@pytest.mark.parametrize("ids", [
    [*range(999), 2**62], [i * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for i in range(1000)], [-(2**63), *range(998), 2**63 - 1], [None, *[7] * 9, *range(100, 1090)]])
def test_ordered_buckets_hold_equally_many_rows(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    rows = df.withColumn("bucket", shared.order_bucket(df, "doc_id", 10)).collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    buckets = [r["bucket"] for r in rows]
    assert buckets == sorted(buckets) and buckets[0] == 0 and set(buckets) == set(range(10))
    assert max(Counter(buckets).values()) <= 110
    sums = shared.with_running_total(df.withColumn("one", F.lit(1)), "doc_id", "one", "before").collect()
    assert sorted(r["before"] for r in sums) == list(range(len(ids)))


def test_rules_count_exactly_and_reject_junk(docs, none, rows):
    found = {r["doc_id"]: r for r in rules.judge_quality(docs).collect()}
    for key, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if twice[run] > 1 for k in range(8)}
        row = found[key]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (row["n_dup_lines"], row["n_symbols"]) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))
    assert found[5]["kept"] and not found[50]["kept"] and not found[23]["kept"]
    assert rules.judge_quality(none).isEmpty()


def test_near_copies_meet_in_one_region(spark):
    visits = [(1, [10, 11, 12, 13, 14]), (2, [10, 11, 12, 13, 15]), (3, [13, 16]), (4, [17]), (5, [18]), (5, [18])]
    found = similarity.shared_regions(spark.createDataFrame(visits, "doc_id long, pivots array<long>")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["region"], []).append(row["doc_id"])
    assert sorted(sorted(ids) for ids in groups.values()) == [[1, 2], [1, 2, 3]]


def test_jaccard_components_match_all_pairs(docs, none, rows, monkeypatch):
    monkeypatch.setattr(similarity, "ISLAND_BLOCK", 2)  # deal even small islands to several tasks
    monkeypatch.setattr(similarity, "REGION_BLOCK", 2)
    monkeypatch.setattr(similarity, "PAIRS", 1)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall((text or "").translate(fold))
        sets[key] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    near = {a: [b for b in sets if b != a and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])] for a in sets}
    least = {k: k for k in sets}
    for _ in sets:
        least = {k: min([least[k], *(least[b] for b in near[k])]) for k in sets}
    found = {r["doc_id"]: tuple(r)[1:] for r in similarity.jaccard_components(docs, 4, 85).collect()}
    assert found == {k: (len(sets[k]), len(near[k]), least[k]) for k in sets}
    assert similarity.jaccard_components(none).isEmpty()


def test_pivot_regions_find_every_link():
    random = np.random.default_rng(4)
    base = random.integers(0, 10**9, 200)
    sets = [np.unique(np.where(random.random(200) < random.random() / 3, random.integers(0, 10**9, 200), base)) for _ in range(300)]
    one, other = similarity.metric_join(sets, 80)
    want = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets)
            if i != j and 100 * (n := len(np.intersect1d(a, b))) >= 80 * (len(a) + len(b) - n)}
    assert set(zip(one.tolist(), other.tolist())) == want and len(one) == len(want)


def assert_repeats_removed(docs, rows):
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    starts = Counter(text[i:i + 400] for text in raw.values() for i in range(len(text) - 399))
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for key, text in raw.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if starts[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert found[key]["kept"] == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert found[key]["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()
    return found


def test_repeats_match_every_string(docs, none, rows):
    found = assert_repeats_removed(docs, rows)
    assert found[5]["kept"] == b"" and repeats.remove_repeats(none).isEmpty()


def test_no_task_compares_all_surroundings_of_a_common_passage(spark, monkeypatch):
    passage, merged, merge = prose(50, 120), [], repeats.merge_contexts
    texts = [f"{prose(60 + i, 60)} {passage} {prose(90 + i, 60)}" for i in range(30)]
    rare = prose(51, 120)
    texts += [f"{rare} {prose(120, 9)}", f"{prose(121, 9)} {rare}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(repeats, "COMMON", 8)
    monkeypatch.setattr(repeats, "merge_contexts", lambda runs, *more: merged.append(runs) or merge(runs, *more))
    assert_repeats_removed(docs, list(enumerate(texts)))
    grams = Counter(suffix[:200] for r in merged[0].collect() for suffix, _, _ in repeats.decoded(r["run"]))
    assert 0 < max(grams.values()) <= 8


def test_mix_meets_its_targets(docs, none, rows):
    found = {r["doc_id"]: r for r in mixing.taken_words(docs).collect()}
    taken, target, source = defaultdict(int), {}, {r[0]: r[3] for r in rows}
    for key, row in found.items():
        assert 0 <= row["taken"] <= 2 * row["size"]
        taken[source[key]] += row["taken"]
        target[source[key]] = row["target"]
    assert all(abs(taken[s] - target[s]) <= 128 for s in target) and len(found) == len(rows)
    texts = mixing.mixed_documents(docs).toPandas()
    words = texts.text.map(lambda t: len(WORD.findall(t))).groupby(texts.doc_id).sum().to_dict()
    assert words == {k: r["taken"] for k, r in found.items() if r["taken"]} and list(texts.columns) == docs.columns
    assert mixing.taken_words(none).isEmpty() and mixing.mixed_documents(none).isEmpty()
    assert sorted(mixing.permuted(np.arange(100), 100, "key")) == list(range(100))


def test_classifier_ranks_held_out_junk_below_prose(spark, small, none):
    docs, labels = spark.read.parquet(f"{small}/documents.parquet"), spark.read.parquet(f"{small}/labels.parquet")
    found = quality.classify(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = found.score[found.quality == 1].to_numpy(), found.score[found.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() > 0.95 and found.predicted[found.quality == 1].mean() > 0.95
    untrained = quality.classify(docs.limit(5), labels.limit(0)).toPandas()
    assert (untrained.score == 0.5).all() and quality.classify(none, labels.limit(0)).isEmpty()


def test_classifier_learns_from_metadata(spark):
    # Made up for the test: equal texts, told apart by their stated length alone.
    docs = spark.range(400).selectExpr("id AS doc_id", "'the same text' AS text", "IF(id % 2 = 0, 10L, 100000L) AS n_chars")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    found = quality.classify(docs, labels).where("held_out").toPandas()
    assert found.score[found.doc_id % 2 == 1].min() > 0.7 and found.score[found.doc_id % 2 == 0].max() < 0.3


def test_archives_store_equal_pages_once(spark):
    big = "<p>" + "made up for the test " * 60
    pages = [(1, "http://b.example/x", big), (2, "http://a.example:81/y?z", big), (3, None, None), (4, "http://a.example/", "é"),
             (5, "http://a.example/", "é"), (6, "http://[", big), (7, "http://b.example/x", "")]
    captures = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3))
    folder = archives.write_index(captures)
    found = {r["page_id"]: r for r in archives.read_archives(spark, folder).collect()}
    for key, _, html in pages:
        raw, copy = (html or "").encode(), html == big and key != 6
        assert tuple(found[key])[1:] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if copy else "response", 6 if copy else None)
    index = archives.CaptureIndex(spark, folder)
    assert [body.decode() for _, body in index.find("http://a.example/")] == ["é", "é"] and index.find("http://c.example/") == []
    empty = archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert archives.read_archives(spark, archives.write_index(empty)).isEmpty()
