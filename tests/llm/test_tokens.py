"""Token shards, packing and length counts against the tokenizer itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from taskpulse.llm import lengths, packing, wavelet
from taskpulse.llm.encoding import Encoder, tokenizer_file

FILE = tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids(rows):
    tokenizer = Encoder(FILE).tokenizer
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    rnd, encoder = random.Random(3), Encoder(tokenizer_file(name))
    texts = [None, "", "don't 'tis o'clock. İİ.", *("".join(rnd.choice("abAB'. ,!\n\t\x0b\x1céİ1２<|>_") for _ in range(30)) for _ in range(500))]
    found, at = encoder.encode(pa.array(texts, pa.string()))
    for text, low, high in zip(texts, at, at[1:]):
        assert found[low:high].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_wavelet_matrix_answers_like_a_list():
    values = np.random.default_rng(1).integers(0, 50, 3000)
    matrix = wavelet.WaveletMatrix.of(values, 6)
    assert matrix.ids().tolist() == values.tolist()
    for i in (0, 1, 511, 512, 513, 2999):
        assert matrix.access(i) == values[i]
        assert matrix.rank(7, i) == (values[:i] == 7).sum()
    places = np.flatnonzero(values == 7)
    assert [matrix.select(7, k) for k in range(len(places))] == places.tolist()
    assert matrix.select(7, len(places)) is None and matrix.rank(64, 3000) == 0


def test_shards_keep_every_document_in_order(spark, docs, ids):
    shards = wavelet.read_shards(spark, wavelet.write_shards(docs, FILE, end_id=2, shard_tokens=500))
    assert shards.count() > 5
    found, start = sorted(map(tuple, wavelet.document_ids(shards).collect())), 0
    for (key, own), row in zip(sorted(ids.items()), found, strict=True):
        own = np.array([*own, 2], "<u4")
        assert row == (key, start, len(own), zlib.crc32(own))
        start += len(own)


def one_by_one(lengths, capacity: int) -> int:
    """Sequences that best fit needs when it places one piece after another."""
    free: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [room for room in free if room >= length]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else capacity) - length)
    return len(free)


def test_packing_is_whole_and_without_gaps(docs, ids):
    found = packing.pack_documents(docs, FILE, end_id=1, capacity=128).toPandas()
    want = {(k, j): zlib.crc32(np.array([*own, 1][128 * j:128 * (j + 1)], "<u4")) for k, own in ids.items() for j in range(len(own) // 128 + 1)}
    assert dict(zip(zip(found.doc_id, found.piece), found.ids_crc32)) == want and len(found) == len(want)
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= 128
    assert found.sequence_id.nunique() == one_by_one(found.length, 128)


def test_packed_sequences_hold_the_ids(docs, ids):
    for row in packing.packed_sequences(docs, FILE, end_id=1, capacity=4096).collect():
        if len(row["doc_ids"]) == len(set(row["doc_ids"])) and max(len(ids[k]) for k in row["doc_ids"]) < 4095:
            assert row["ids"] == [i for k in row["doc_ids"] for i in [*ids[k], 1]]


def test_length_histogram_answers_every_limit(docs, ids):
    histogram = lengths.length_histogram(docs, FILE).cache()
    sizes = np.array([len(own) for own in ids.values()])
    for row in histogram.collect():
        limit = row["n_tokens"]
        assert row["documents"] == (sizes == limit).sum() and row["documents_cut"] == (sizes > limit).sum()
        assert row["tokens_kept"] == np.minimum(sizes, limit).sum() and row["tokens_cut_from"] == sizes[sizes > limit].sum()
    assert lengths.tokens_at_limits(histogram, [0, 33, 10**6]) == {k: np.minimum(sizes, k).sum() for k in (0, 33, 10**6)}
    assert lengths.length_quantiles(histogram, [0.5, 1.0]) == {0.5: np.sort(sizes)[(len(sizes) - 1) // 2], 1.0: sizes.max()}


def test_empty_tables_give_no_rows(spark, none):
    assert wavelet.document_ids(wavelet.read_shards(spark, wavelet.write_shards(none, FILE, 2))).isEmpty()
    assert packing.pack_documents(none, FILE).isEmpty() and lengths.length_histogram(none, FILE).isEmpty()
