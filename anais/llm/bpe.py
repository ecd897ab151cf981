"""Byte-pair encoding and decoding of whole texts in batched numpy merge rounds.

A batch of texts is cut into words by the vocabulary's split pattern. The words
not seen before by this worker are laid out as one flat array of symbols. Each
round looks up every neighbouring pair by binary search over the sorted pair
keys, finds the lowest rank in each word, and merges that pair everywhere in
the word at once. Words with no pair left drop out, so late rounds only touch
the few long words.

Null texts count as empty. Special strings inside a text become their own
token, as the vocabulary file asks. Decoding replaces bytes that are not valid
UTF-8 with U+FFFD and skips null or unknown ids.
"""

from __future__ import annotations

import ctypes
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from anais.llm.vocabulary import byte_letters, parse_vocabulary

# Contractions, words, numbers and other marks with one leading space, then white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
# Words a worker remembers, and characters it works on at a time; both only bound its memory.
KNOWN_WORDS = 150_000
SLICE_CHARS = 1_000_000


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + length]``, one after the other."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(int(length.sum()))]


class MergeTable:
    """Sorted keys of the mergeable pairs, with their ranks and results."""

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        left, right, merged = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        key = left * size + right
        order = np.argsort(key, kind="stable")
        self.size, self.keys, self.ranks = size, key[order], order.astype(np.int32)
        self.merged = merged[order].astype(np.int32)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands among the keys, and its rank."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols to the end; returns all symbols in word order, and new lengths."""
        word = np.flatnonzero(lengths)
        out_lengths = np.zeros(len(lengths), dtype=np.int64)
        active, done = lengths[word].astype(np.int64), []
        at, rank = self._find(symbols, np.r_[symbols[1:], 0]) if len(word) else (symbols, symbols)
        while len(word):
            starts = np.cumsum(active) - active
            rank[starts + active - 1] = NO_RANK
            lowest = np.minimum.reduceat(rank, starts)
            merge = np.flatnonzero((rank == np.repeat(lowest, active)) & (rank != NO_RANK))
            if len(merge):
                # In a run such as "aaaa" every other pair merges, from the left.
                new_run = np.r_[True, np.diff(merge) != 1]
                run_start = merge[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
                merge = merge[(merge - run_start) % 2 == 0]
                symbols[merge] = self.merged[at[merge]]
                keep = np.ones(len(symbols), dtype=bool)
                keep[merge + 1] = False
                active = np.add.reduceat(keep.astype(np.int64), starts)
                symbols, at, rank = symbols[keep], at[keep], rank[keep]
                # Only pairs that touch a merged symbol have changed.
                merged = merge - np.arange(len(merge))
                touched = np.concatenate([merged, merged[merged > 0] - 1])
                touched = touched[touched < len(symbols) - 1]
                at[touched], rank[touched] = self._find(symbols[touched], symbols[touched + 1])
            ended = lowest == NO_RANK
            if ended.any():
                of_ended = np.repeat(ended, active)
                out_lengths[word[ended]] = active[ended]
                done.append((word[ended], active[ended], symbols[of_ended]))
                left = ~of_ended
                symbols, at, rank = symbols[left], at[left], rank[left]
                word, active = word[~ended], active[~ended]
        out = np.empty(int(out_lengths.sum()), dtype=np.int32)
        out_start = np.cumsum(out_lengths) - out_lengths
        for words, length, ids in done:
            before = np.cumsum(length) - length
            out[np.repeat(out_start[words] - before, length) + np.arange(len(ids))] = ids
        return out, out_lengths


class _WordIndex(dict):
    """Numbers words in order of arrival and lists the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class Codec:
    """Encoder and decoder of one vocabulary, with the words it has met."""

    def __init__(self, content: bytes):
        vocabulary = parse_vocabulary(content)
        letters = byte_letters()
        size = max([*vocabulary.ids.values(), *vocabulary.specials.values()]) + 1
        self.byte_ids = np.array([vocabulary.ids[letters[b]] for b in range(256)], dtype=np.int32)
        self.table = MergeTable(vocabulary.merges, size)
        self.words = regex.compile(WORD_PATTERN)
        self.specials = vocabulary.specials
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        byte_of = {letter: b for b, letter in letters.items()}
        tokens = [b""] * size
        for token, number in vocabulary.ids.items():
            tokens[number] = bytes(map(byte_of.__getitem__, token))
        for token, number in self.specials.items():
            tokens[number] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_length = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self._forget()

    def _forget(self) -> None:
        self.index = _WordIndex()
        for special in self.specials:
            self.index[special] = len(self.index)
        self.ids = np.array(list(self.specials.values()), dtype=np.int32)
        self.length = np.ones(len(self.ids), dtype=np.int64)

    def _learn(self) -> None:
        """Merge the words met since the last call."""
        words = [w.encode() for w in self.index.new]
        self.index.new = []
        symbols = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        ids, length = self.table.apply(symbols, np.fromiter(map(len, words), np.int64, len(words)))
        self.ids, self.length = np.concatenate([self.ids, ids]), np.concatenate([self.length, length])

    def _split(self, text: str) -> list[str]:
        if self.cut is None or not any(s in text for s in self.specials):
            return self.words.findall(text)
        parts = self.cut.split(text)
        return [w for p in parts for w in ([p] if p in self.specials else self.words.findall(p))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and the number of ids of each text."""
        if len(self.index) > KNOWN_WORDS:
            self._forget()
        numbers, counts = [], []
        for text in texts:
            words = self._split(text or "")
            numbers.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if self.index.new:
            self._learn()
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        length = self.length[flat]
        ids = gather(self.ids, (np.cumsum(self.length) - self.length)[flat], length)
        ends = np.r_[0, np.cumsum(length)][np.cumsum(counts, dtype=np.int64)]
        return ids, np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ``counts`` ids."""
        length = self.token_length[ids]
        data = gather(self.token_bytes, self.token_start[ids], length).tobytes()
        ends = np.r_[0, np.cumsum(length)][np.cumsum(counts, dtype=np.int64)].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends, strict=True)]


@lru_cache(maxsize=2)
def codec(content: bytes) -> Codec:
    """The worker's codec for a vocabulary file, built once."""
    return Codec(content)


def slices(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut rows into runs of about ``most`` in total size; a larger row stands alone."""
    if not len(sizes):
        return []
    group = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def free_memory() -> None:
    """Give the memory that a finished batch has left unused back to the system.

    Workers wait for their next task with all they have ever taken, beside those of other operators.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    return np.array(pc.binary_length(texts).fill_null(0), dtype=np.int64)


def encode_bpe(text: Column, vocabulary: Broadcast) -> Column:
    """array<int>: the ids of each whole text."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own, ids, counts = codec(vocabulary.value), [], []
        sizes = text_sizes(texts)
        for a, b in slices(sizes, SLICE_CHARS):
            some, count = own.encode(texts[a:b].to_pylist())
            ids.append(some)
            counts.append(count)
        offsets = np.r_[0, np.cumsum(np.concatenate(counts))] if counts else np.zeros(1)
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        free_memory()
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat, pa.int32()))

    return encode(text)


def decode_bpe(ids: Column, vocabulary: Broadcast) -> Column:
    """string: the text that the ids stand for; a null list gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        own, texts = codec(vocabulary.value), []
        counts = np.array(pc.list_value_length(lists).fill_null(0), dtype=np.int64)
        for a, b in slices(counts, SLICE_CHARS):
            some = np.array(lists[a:b].flatten().fill_null(-1), dtype=np.int64)
            known = (some >= 0) & (some < len(own.token_length))
            count = np.diff(np.r_[0, np.cumsum(known)][np.cumsum(counts[a:b])], prepend=0)
            texts += own.decode(some[known], count)
        free_memory()
        return pa.array(texts, pa.string())

    return decode(ids)
