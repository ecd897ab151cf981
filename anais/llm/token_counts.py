"""Token counts of whole texts by finite-state machines instead of an encoder.

Two deterministic machines are compiled from a word-based byte-pair vocabulary:

* The *splitter* reads character classes and marks where words begin. It has
  five states, so what a chunk of text does to every state is one element of a
  small table of state maps. Chunks are read side by side, their maps are
  composed by a parallel prefix scan, and each chunk then starts in its right
  state.
* The *counter* reads the bytes of a word. Each transition carries the change
  in the number of tokens that the bytes read so far encode to, so a word's
  count is the sum along its path. Its last byte is a letter of its own, which
  leads back to the start. All words of a batch advance together, one byte a
  step. States and transitions are compiled when a text first needs them.

The counter's state holds the longest suffix that may grow into a token and, for
each place in it, the last token of the encoding up to there. A token can follow
another only if no merge would have joined them across the border, which the two
tokens' merge histories decide. So each place has exactly one last token.

Null texts count as empty. Texts are normalised as the vocabulary asks (NFC, lower
case, white space dropped). A special string inside a text counts as one token.
Letters newer than Python's Unicode tables are taken for marks.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from anais.llm.bpe import slices, text_sizes
from anais.llm.vocabulary import byte_letters, parse_vocabulary

# White space as Unicode defines it.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Character classes; an apostrophe that opens a contraction of two or three characters has its own.
SPACE, LETTER, NUMBER, MARK, SHORT, LONG = range(6)
# Splitter states: between words, in letters, in marks, and one or two characters before a contraction's end.
BETWEEN, LETTERS, MARKS, ONE_LEFT, TWO_LEFT = range(5)
CHUNK = 256
SLICE_CHARS = 2_000_000
# Cells of the transition table; a full table is compiled anew, which bounds a worker's memory.
MOST_CELLS = 24_000_000
BASE = -1


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or MARK for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], MARK) for c in range(sys.maxunicode + 1)), np.uint8
    )
    table[WHITE_SPACE] = SPACE
    return table


def splitter_step(state: int, kind: int) -> tuple[int, bool]:
    """Next state, and whether this character begins a word."""
    if kind == SPACE:
        return BETWEEN, False
    if state in (ONE_LEFT, TWO_LEFT):
        return (BETWEEN if state == ONE_LEFT else ONE_LEFT), False
    if state == MARKS and kind in (MARK, SHORT, LONG):
        return MARKS, False
    if kind == NUMBER:
        return BETWEEN, True
    to = {LETTER: LETTERS, MARK: MARKS, SHORT: ONE_LEFT, LONG: TWO_LEFT}[kind]
    return to, not (state == LETTERS and kind == LETTER)


class Splitter:
    """The splitter with the table of all maps that texts can make of its states."""

    def __init__(self):
        step = [[splitter_step(s, k) for k in range(6)] for s in range(5)]
        self.next = np.array([[to for to, _ in row] for row in step], dtype=np.uint8)
        self.begins = np.array([[b for _, b in row] for row in step])
        single = [tuple(int(self.next[s, k]) for s in range(5)) for k in range(6)]
        number = {tuple(range(5)): 0}
        maps = list(number)
        for m in maps:  # grows while it is read, until no new map appears
            for k in single:
                both = tuple(k[s] for s in m)
                if both not in number:
                    number[both] = len(maps)
                    maps.append(both)
        self.maps = np.array(maps, dtype=np.uint8)
        self.then = np.array(
            [[number[tuple(b[s] for s in a)] for b in maps] for a in maps], dtype=np.uint16
        )
        self.of_kind = np.array([number[k] for k in single], dtype=np.uint16)

    def word_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Whether each character begins a word."""
        padded = np.zeros(-(-len(kinds) // CHUNK) * CHUNK, dtype=np.uint8)
        padded[: len(kinds)] = kinds
        columns = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
        scan = np.zeros(columns.shape[1], dtype=np.uint16)
        for kind in columns:
            scan = self.then[scan, self.of_kind[kind]]
        reach = 1
        while reach < len(scan):  # after each round a map covers twice as many chunks
            scan[reach:] = self.then[scan[:-reach], scan[reach:]]
            reach *= 2
        state = np.r_[BETWEEN, self.maps[scan[:-1], BETWEEN]].astype(np.uint8)
        starts = np.empty(columns.shape, dtype=bool)
        for kind, out in zip(columns, starts, strict=True):
            out[:] = self.begins[state, kind]
            state = self.next[state, kind]
        return starts.T.reshape(-1)[: len(kinds)]


class Counter:
    """The counting machine over bytes; 256 + b stands for byte b at the end of a word."""

    def __init__(self, content: bytes):
        vocabulary = parse_vocabulary(content)
        letters, end = byte_letters(), vocabulary.word_end
        self.specials = list(vocabulary.specials)
        # Tokens as strings over the machine's 512 letters.
        text: dict[int, str] = {}
        for b, letter in letters.items():
            text[vocabulary.ids[letter]] = chr(b)
            if end:
                text[vocabulary.ids[letter + end]] = chr(256 + b)
        self.parts: dict[int, tuple[int, int, int]] = dict.fromkeys(text, (BASE, 0, 0))
        self.rank: dict[tuple[int, int], int] = {}
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            self.rank[left, right] = rank
            if merged not in text:
                text[merged] = text[left] + text[right]
                self.parts[merged] = (rank, left, right)
        self.tokens = {t: number for number, t in text.items()}
        self.prefixes = {t[:k] for t in self.tokens for k in range(len(t))}
        self.fits: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        # A state: the open suffix, and (last token, tokens so far less those now) at each place in it.
        start = ("", ((BASE, 0),))
        self.states, self.number = [start], {start: 0}
        self.column = np.full(512, -1, dtype=np.int64)
        self.table = np.zeros((1024, 64), dtype=np.int32)  # state * 256 + change + 128, or 0 if not compiled

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come straight after ``left`` in an encoding.

        Walks back through the merges that made the two tokens, latest first, and
        looks for one that would have joined the pieces then at the border.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        x, y, x_until, y_until = left, right, sys.maxsize, sys.maxsize
        fits = True
        while fits:
            joined = self.rank.get((x, y))
            if joined is not None and joined < x_until and joined <= y_until:
                fits = False
                break
            (x_rank, _, x_right), (y_rank, y_left, _) = self.parts[x], self.parts[y]
            if x_rank == y_rank == BASE:
                break
            if x_rank >= y_rank:
                x, x_until = x_right, x_rank
            else:
                y, y_until = y_left, y_rank
        self.fits[left, right] = fits
        return fits

    def _compile(self, state: int, letter: int) -> int:
        """The table's entry for a state and a letter."""
        suffix, places = self.states[state]
        suffix += chr(letter)
        for k in range(len(suffix)):
            token = self.tokens.get(suffix[k:])
            if token is not None:
                before, count = places[k]
                if before == BASE or self.follows(before, token):
                    break
        change = count + 1
        if letter >= 256:
            return change + 128
        places = [(last, n - change) for last, n in places] + [(token, 0)]
        k = 0
        while suffix[k:] not in self.prefixes:
            k += 1
        to = (suffix[k:], tuple(places[k:]))
        number = self.number.get(to)
        if number is None:
            number = self.number[to] = len(self.states)
            self.states.append(to)
        return number * 256 + change + 128

    def _fill(self, states: np.ndarray, letters: np.ndarray) -> None:
        """Compile the transitions that some words need now."""
        for letter in np.unique(letters[self.column[letters] < 0]).tolist():
            self.column[letter] = self.column.max() + 1
        missing = np.unique(states * 512 + letters)
        entries = [self._compile(*divmod(m, 512)) for m in missing.tolist()]
        rows, columns = self.table.shape
        if len(self.states) > rows or self.column.max() >= columns:
            grown = np.zeros((max(rows, len(self.states) * 3 // 2), max(columns, int(self.column.max()) + 17)), np.int32)
            grown[:rows, :columns] = self.table
            self.table = grown
        self.table[missing // 512, self.column[missing % 512]] = entries

    def count(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Tokens of each word; ``data`` holds bytes, with 256 added at word ends."""
        if self.table.size > MOST_CELLS:
            self._forget()
        order = np.argsort(-length, kind="stable")
        start, longest_first = start[order], length[order]
        counts, state = np.zeros(len(start), dtype=np.int64), np.zeros(len(start), dtype=np.int64)
        going = np.searchsorted(-longest_first, -np.arange(1, int(length.max(initial=0)) + 1), side="right")
        for step, n in enumerate(going.tolist()):
            letters, state = data[start[:n] + step], state[:n]
            column = self.column[letters]
            entry = np.where(column < 0, 0, self.table[state, column])
            missing = entry == 0
            if missing.any():
                self._fill(state[missing], letters[missing])
                entry[missing] = self.table[state[missing], self.column[letters[missing]]]
            counts[:n] += (entry & 255) - 128
            state = entry.astype(np.int64) >> 8
        out = np.empty_like(counts)
        out[order] = counts
        return out


class TokenCounter:
    """Both machines over batches of texts."""

    def __init__(self, content: bytes):
        self.splitter, self.counter = Splitter(), Counter(content)

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each text."""
        specials, plain = np.zeros(len(texts), dtype=np.int64), []
        for k, text in enumerate(texts):
            text = text or ""
            for special in self.counter.specials:
                if special in text:
                    specials[k] += text.count(special)
                    text = text.replace(special, "\n")
            # Lower case letter by letter: a final sigma is no special case.
            plain.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        joined = "\n".join([*plain, "", ""])  # two line ends, so that two characters follow every quote
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        kinds = character_classes()[points]
        quotes = np.flatnonzero(points == ord("'"))
        one, two = points[quotes + 1].astype(np.int64), points[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        kinds[quotes[np.isin(one << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
        begins = self.splitter.word_starts(kinds)
        filled = kinds != SPACE
        ends = filled & np.r_[begins[1:] | ~filled[1:], True]
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        byte_end = np.cumsum(width)
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        data = np.frombuffer(joined.encode(), dtype=np.uint8).astype(np.int64)
        data[byte_end[last] - 1] += 256
        start = byte_end[first] - width[first]
        counts = self.counter.count(data, start, byte_end[last] - start)
        text_ends = np.cumsum([len(p) + 1 for p in plain], dtype=np.int64)
        words_before = np.searchsorted(first, text_ends)
        return specials + np.diff(np.r_[0, np.cumsum(counts)][words_before], prepend=0)


@lru_cache(maxsize=2)
def token_counter(content: bytes) -> TokenCounter:
    """The worker's machines for a vocabulary file, compiled once."""
    return TokenCounter(content)


def count_tokens(text: Column, vocabulary: Broadcast) -> Column:
    """bigint: the number of tokens of each whole text."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        own = token_counter(vocabulary.value)
        sizes = text_sizes(texts)
        counts = [own(texts[a:b].to_pylist()) for a, b in slices(sizes, SLICE_CHARS)]
        return pa.array(np.concatenate(counts) if counts else [], pa.int64())

    return count(text)
