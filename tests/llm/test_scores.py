"""Scores and estimates against plain sums, sets and loops."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from taskpulse.llm import fingerprints, quality, rules
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_linear_time_score_is_the_sum_over_all_pairs():
    random = np.random.default_rng(3)
    count = quality.BUCKETS + quality.STATISTICS + 2
    machine = quality.FactorisationMachine(random.normal(0, 0.2, count), random.normal(0, 0.2, (count, quality.FACTORS)))
    texts = [prose(1, 40), None, "", "one", "BUY NOW!!! ### $$$ " * 5, prose(2, 15) + "\n" + prose(2, 15)]
    x = quality.features(pa.array(texts, pa.string()), [np.array([40, np.nan, 0, 3, 95, 180.0])])
    for found, a, b in zip(machine.score(x), x.at, x.at[1:]):
        terms = list(zip(x.index[a:b], x.value[a:b].astype(float)))
        total = sum(machine.weights[i] * v for i, v in terms)
        total += sum(machine.factors[i] @ machine.factors[j] * v * w for (i, v), (j, w) in combinations(terms, 2))
        assert found == pytest.approx(1 / (1 + np.exp(-total)), abs=1e-5)


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _contained(part: set, whole: set) -> float:
    return len(part & whole) / len(part) if part else float(not whole)


def test_likeness_is_the_share_of_common_shingles(docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    keys = sorted(texts)
    whole = {r["doc_id"]: r for r in fingerprints.edit_resistance(docs, fraction=1 - 1e-9).collect()}
    quarter = {r["doc_id"]: r for r in fingerprints.edit_resistance(docs).collect()}
    for key, after in zip(keys, keys[1:] + keys[:1]):
        cut = len(texts[key]) // 4
        own, edited = _shingles(texts[key]), _shingles(texts[key][:len(texts[key]) - cut] + texts[after][:cut])
        # A sketch that keeps every shingle gives the share itself.
        assert whole[key]["near_edited"] == pytest.approx(_contained(own, edited))
        assert whole[key]["near_next"] == pytest.approx(_contained(own, _shingles(texts[after])))
        if len(own) > 100:  # four standard errors of a sample of a quarter
            error = 4 * (0.25 / (fingerprints.FRACTION * len(own))) ** 0.5
            assert abs(quarter[key]["near_edited"] - _contained(own, edited)) < error


def test_quality_is_the_posterior_of_the_votes(docs):
    """Expectation maximisation document by document, without grouping equal votes."""
    cast = rules.text_statistics(docs).select("doc_id", *[v.alias(n) for n, v in rules.votes().items()]).toPandas()
    votes = cast.drop(columns="doc_id").to_numpy()
    accuracy = np.full(votes.shape[1], 0.8)
    for _ in range(50):
        good = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        right = np.where(votes > 0, good[:, None], np.where(votes < 0, 1 - good[:, None], 0)).sum(0)
        accuracy = np.clip((4 + right) / (5 + (votes != 0).sum(0)), 0.5, 0.99)
    want = dict(zip(cast.doc_id, 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))))
    found = {r["doc_id"]: r["quality"] for r in rules.judge_quality(docs).collect()}
    assert found == pytest.approx(want, abs=1e-9)
