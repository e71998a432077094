"""Fill-in-the-middle examples from documents.

A text is cut into prefix, middle and suffix, and written with the suffix ahead
of the middle, so that a model learns to fill gaps. Cuts are ranks among the
units of a text: its code points, or its words. An indexable skip list over the
units turns a rank into a place in the text. Each lane holds, for every node,
how many units and how many code points lie between it and the next node of the
lane; a search runs along the thinnest lane as far as the rank allows, then
goes down to the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.encoding import blocks
from taskpulse.llm.hashing import BLANK, text_bytes
from taskpulse.llm.words import bound

MARKS = ("<P>", "<S>", "<M>")
#: One node in so many also stands on the next lane.
SPARSER = 16
ROWS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class SkipList:
    """The units of many texts, one text after another.

    ``widths`` are the code points of each unit, and ``at`` says where each
    text's units begin (with the end of the last). The first unit of a text is
    on every lane, so no step leaves a text."""

    def __init__(self, widths: np.ndarray, at: np.ndarray):
        random = np.random.default_rng(11)
        self.count = np.diff(at)
        heads = at[:-1][self.count > 0]
        #: Per lane: units and code points up to the next node, and the node's place one lane below.
        self.lanes = [(np.ones(len(widths), np.int32), widths, np.zeros(0, np.int32))]
        self.heads = heads
        while len(self.lanes[-1][0]) > 2 * len(self.heads) + SPARSER:
            units, points, _ = self.lanes[-1]
            chosen = random.random(len(units)) < 1 / SPARSER
            chosen[self.heads] = True
            nodes = np.flatnonzero(chosen)
            self.lanes.append((np.add.reduceat(units, nodes), np.add.reduceat(points, nodes), nodes))
            self.heads = np.searchsorted(nodes, self.heads)

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """Per text, the code points before its unit number ``rank`` (from 0; the
        number of units stands for the end of the text)."""
        found = np.zeros(len(self.count), np.int64)
        some = np.flatnonzero(self.count > 0)
        at, left, place = self.heads.copy(), ranks[some].astype(np.int64), np.zeros(len(some), np.int64)
        for units, points, below in reversed(self.lanes):
            moving = np.flatnonzero(left > 0)
            while len(moving):
                moving = moving[units[at[moving]] <= left[moving]]
                here = at[moving]
                left[moving] -= units[here]
                place[moving] += points[here]
                at[moving] += 1
                moving = moving[left[moving] > 0]
            if len(below):  # who stands at the end has no way left to go
                at = below[np.minimum(at, len(below) - 1)]
        found[some] = place
        return found


def text_units(texts: pa.Array, words: bool) -> SkipList:
    """The skip list over the code points of all texts, or over their words. A
    word reaches up to the next one; the first includes white space before it."""
    data, at = text_bytes(texts)
    leads = (data & 0xC0) != 0x80
    points = np.concatenate([[0], np.cumsum(leads, dtype=np.int32)])
    if not words:
        return SkipList(np.ones(points[-1], np.int32), points[at])
    starts = ~BLANK[data]
    starts[1:] &= BLANK[data[:-1]]
    cuts = at[:-1][np.diff(at) > 0]
    starts[cuts] = True
    for low, high in zip(cuts, [*cuts[1:], len(data)]):  # a text that begins with white space
        if BLANK[data[low]]:
            first = low + 1 + np.flatnonzero(starts[low + 1:high])[:1]
            starts[first] = False
    starts = np.flatnonzero(starts)
    return SkipList(np.diff(points[starts], append=points[-1]).astype(np.int32), np.searchsorted(starts, at))


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20, words: bool = False) -> DataFrame:
    """One training text per document: ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the documents are cut at two random units, and of those
    ``suffix_first`` percent have the suffix ahead of the prefix (form ``spm``),
    the others behind it (``psm``). The rest, empty and null texts, and texts
    that hold one of ``MARKS`` stay as they are (``plain``, with null lengths).
    All choices follow from ``seed`` and ``doc_id``, so equal ids are cut at equal
    shares of their texts; a null id counts as the word "None". Other columns are
    not read."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, most=1 << 20):
            units, keys = text_units(batch.column("text"), words), batch.column("doc_id").to_pylist()
            draws = np.array([np.frombuffer(hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16], ">u4") for key in keys]).astype(np.int64)
            cuts = np.sort(draws[:, :2] % (units.count + 1)[:, None], axis=1)
            first, second = units.places(cuts[:, 0]).tolist(), units.places(cuts[:, 1]).tolist()
            forms, outputs = [], []
            for text, a, b, draw in zip(batch.column("text").to_pylist(), first, second, draws.tolist()):
                text = text or ""
                if not text or draw[2] % 100 >= percent or any(m in text for m in MARKS):
                    forms.append("plain")
                    outputs.append(text)
                elif draw[3] % 100 < suffix_first:
                    forms.append("spm")
                    outputs.append(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")
                else:
                    forms.append("psm")
                    outputs.append(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units.count.astype(np.int64)), pa.array(forms), pa.array(np.array(first, np.int64), mask=plain),
                 pa.array(np.array(second, np.int64) - np.array(first, np.int64), mask=plain), pa.array(outputs, pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select("doc_id", "text").mapInArrow(rows, ROWS)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from. Its pieces hold no mark, so the
    marks in the output are the three that were put there."""
    swapped = form == "spm"
    pieces = bound(F.split(output, "<[PSM]>", -1), lambda p: F.concat(
        F.when(swapped, F.get(p, F.lit(2))).otherwise(F.get(p, F.lit(1))), F.get(p, F.lit(3)),
        F.when(swapped, F.get(p, F.lit(1))).otherwise(F.get(p, F.lit(2)))))
    return F.when(form == "plain", output).otherwise(pieces)
