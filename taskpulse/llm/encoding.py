"""Token ids of whole Arrow columns of texts.

Tokenizers that ignore case, and whose words are independent of each other and
of the white space between them, meet each word once: a process keeps the ids of the words it has
seen, and texts are assembled from those with array operations. Other
tokenizers encode each text whole. The ids are the tokenizer's own either way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept before the memory of a process starts anew.
REMEMBERED = 1_000_000
#: A word that is letters, then ASCII marks: its two halves have ids of their own.
HALVES = r"^(?P<core>\p{L}+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - (ends - lengths), lengths)
    at += np.arange(len(at))
    return flat[at]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Encoder:
    """Encodes columns of texts with one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        whole = self.tokenizer.encode("one  two\nthree", add_special_tokens=False).ids
        apart = [i for w in ("one", "two", "three") for i in self.tokenizer.encode(w, add_special_tokens=False).ids]
        lower = self.tokenizer.encode("oNE", add_special_tokens=False).ids == self.tokenizer.encode("one", add_special_tokens=False).ids
        self.by_word = bool(suffix) and lower and whole == apart
        if self.by_word:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for w, i in vocabulary.items() if w.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([""], pa.string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.zeros(1, np.int64)

    def _apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum())), lengths

    def _learn(self, words: pa.Array) -> None:
        """Remember the ids of new words. Words of letters are encoded many at
        a time and told apart by the ids that end a word."""
        if len(self.words) + len(words) > REMEMBERED:
            self._forget()
        plain = pc.match_substring_regex(words, r"^\p{L}+$")
        letters, others = words.filter(plain), words.filter(pc.invert(plain)).to_pylist()
        flat, lengths = [], []
        for k in range(0, len(letters), 256):
            block = letters.slice(k, 256).to_pylist()
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(block)], add_special_tokens=False)[0].ids, np.uint32)
            cuts = np.flatnonzero(self.ends[ids])
            if len(cuts) == len(block):
                size = np.diff(cuts, prepend=-1)
            else:
                ids, size = self._apart(block)
            flat.append(ids)
            lengths.append(size)
        ids, size = self._apart(others)
        flat, lengths = np.concatenate([*flat, ids]), np.concatenate([*lengths, size]).astype(np.int64)
        self.words = pa.concat_arrays([self.words, letters, pa.array(others, pa.string())])
        self.starts = np.concatenate([self.starts, len(self.ids) + offsets_of(lengths)[:-1]])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, flat])

    def _places(self, words: pa.Array) -> np.ndarray:
        found = pc.index_in(words, value_set=self.words)
        if found.null_count:
            self._learn(pc.unique(words.filter(found.is_null())))
            found = pc.index_in(words, value_set=self.words)
            if found.null_count:  # the memory was cleared meanwhile
                self._learn(pc.unique(words.filter(found.is_null())))
                found = pc.index_in(words, value_set=self.words)
        return found.to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids
        begin (with the end of the last). A null text has none."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        if not self.by_word:
            ids, lengths = self._apart(texts.to_pylist())
            return ids, offsets_of(lengths)
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        unique = coded.dictionary
        # This capital's lower case ends in a mark of its own, which would join the tail.
        halves = pc.extract_regex(pc.if_else(pc.match_substring(unique, "\u0130"), "", unique), HALVES)
        core = pc.coalesce(pc.ascii_lower(pc.struct_field(halves, "core")), unique)
        tail = pc.fill_null(pc.struct_field(halves, "tail"), "")
        both = self._places(pa.concat_arrays([core, tail]))
        both = both.reshape(2, -1).T.ravel()
        size = self.lengths[both]
        flat = ragged(self.ids, self.starts[both], size)
        size = size.reshape(-1, 2).sum(1)
        at = coded.indices.to_numpy(zero_copy_only=False)
        words = size[at]
        ids = ragged(flat, offsets_of(size)[at], words)
        return ids, offsets_of(words)[split.offsets.to_numpy() - split.offsets[0].as_py()]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of this process for ``path``."""
    return Encoder(path)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``most`` bytes; a
    longer text is a run of its own. At the end Arrow gives its free memory back,
    as the process goes on to serve other tasks."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        run = np.cumsum(size, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)
    pa.default_memory_pool().release_unused()
