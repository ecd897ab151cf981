"""Aligning the tokens of two tokenizers over the same texts.

Where tokens of both end at the same byte, the text is cut into groups. Every token of
one side is linked with every token of the other side in its group. A link counts as
often as there are documents that hold its pair of ids, over the whole table:

1. Tasks align their documents and collect (pair, document) records. Whenever many have
   come together they are sorted by the first side's id, dealt by that id over ``PARTS``
   parts, and kept as one compressed run a part.
2. The runs of a part are merged through a heap that always gives the smallest first id.
   So all counts of an id are complete together, and with them its highest. Merges take
   at most ``FAN_IN`` runs; more runs are merged in several passes.
3. The counts go back to bundles of runs, which add them up per document.

A run lists each pair once with its number of documents, so a token that stands in every
document costs one entry a run. What a task holds is bounded by ``RUN_RECORDS``, ``FAN_IN``
and the size of the two vocabularies, and every step is stored in the shared folder.

Defined results: a text that is null or empty, or that one tokenizer changes (its tokens'
bytes differ from a blank and the text), has no tokens, and its groups are ''. Rows are kept
as they are, also those that repeat or have no id. Other columns take no part.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from anais.llm.bpe import Codec, gather, slices, text_sizes
from anais.session import materialize

PARTS = 64
FAN_IN = 256
RUN_RECORDS = 3_000_000
SLICE_BYTES = 1 << 20
# A record is a pair of ids and, in its low bits, the document's place in the run.
PLACE_BITS = 20
# Columns that pass between the steps: those of documents, those of runs, and those of counts.
OF_TEXT = ["run", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
OF_RUN = ["run", "part", "pairs", "holders", "places", "times"]
ROW = [*OF_TEXT, *OF_RUN[1:]]
OF_COUNT = ["part", "pairs", "holders", "highest"]
TYPES = {"place": pa.int32(), "part": pa.int32(), "groups": pa.string()} | dict.fromkeys(
    ["pairs", "holders", "places", "times", "highest", "best", "summed"], pa.binary()
)


def arrow_schema(names: list[str]) -> pa.Schema:
    """The Arrow schema of some columns; those without a type of their own are long."""
    return pa.schema([(n, TYPES.get(n, pa.int64())) for n in names])


def spark_schema(names: list[str]) -> str:
    """The same schema for Spark."""
    kinds = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in arrow_schema(names))


class PlainCodec(Codec):
    """A byte-level vocabulary that reads special strings as plain text."""

    def __init__(self, content: bytes):
        super().__init__(content)
        self.cut = None


class PieceCodec(Codec):
    """A sentencepiece vocabulary. Texts start with the blank that the library would put there.

    No piece has a blank after another character, so blanks and the word behind them are
    encoded once and remembered.
    """

    def __init__(self, content: bytes):
        self.pieces = SentencePieceProcessor(model_proto=content)
        self.specials, self.cut, self.words = {}, None, regex.compile(" +[^ ]*")
        tokens = []
        for k in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(k)
            tokens.append(bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode())
            if "▁" in piece.lstrip("▁"):
                self.words = regex.compile("(?s).+")
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_length = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self._forget()

    def _learn(self) -> None:
        words, self.index.new = self.index.new, []
        blank = [self.pieces.piece_to_id("▁")]
        found = [blank if w == " " else ids for w, ids in zip(words, self.pieces.encode([w[1:] for w in words], num_threads=1))]
        self.ids = np.concatenate([self.ids, *(np.array(x, dtype=np.int32) for x in found)])
        self.length = np.concatenate([self.length, np.array([len(x) for x in found], dtype=np.int64)])


@lru_cache(maxsize=1)
def codecs(first: bytes, second: bytes) -> tuple[PlainCodec, PieceCodec]:
    """The worker's codecs for two vocabulary files, built once."""
    return PlainCodec(first), PieceCodec(second)


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each run of ``counts`` values."""
    return np.diff(np.r_[0, np.cumsum(values)][np.r_[0, np.cumsum(counts)]])


def same_bytes(own: Codec, ids: np.ndarray, counts: np.ndarray, wanted: list[bytes]) -> np.ndarray:
    """Whether each text's tokens spell the wanted bytes."""
    length = own.token_length[ids]
    data = gather(own.token_bytes, own.token_start[ids], length).tobytes()
    ends = np.cumsum(sums(length, counts)).tolist()
    return np.array([data[a:b] == w for a, b, w in zip([0, *ends], ends, wanted)], dtype=bool)


@lru_cache(maxsize=2)
def decimals(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All numbers below ``size`` as text with one more byte each: bytes, starts and lengths."""
    texts = [b"%d," % k for k in range(size)]
    length = np.array([len(t) for t in texts], dtype=np.int64)
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum(length) - length, length


class Alignment:
    """Some texts under both tokenizers: ids, groups and sizes."""

    def __init__(self, texts: list[str | None], first: Codec, second: Codec):
        spaced = [" " + t if t else "" for t in texts]
        wanted = [t.encode() for t in spaced]
        sides = [(own, *own.encode(spaced)) for own in (first, second)]
        ok = np.array([len(w) > 0 for w in wanted], dtype=bool)
        for own, ids, counts in sides:
            ok &= same_bytes(own, ids, counts, wanted)
        (self.a, self.n_a, ends_a), (self.b, self.n_b, ends_b) = (
            (kept := ids[np.repeat(ok, counts)], np.where(ok, counts, 0), np.cumsum(own.token_length[kept]))
            for own, ids, counts in sides
        )
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # The group of every token, and the tokens of every group.
        self.of_a, self.of_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        self.in_a, self.in_b = (np.bincount(x, minlength=len(cuts)) for x in (self.of_a, self.of_b))
        text_ends = np.cumsum([len(w) * k for w, k in zip(wanted, ok.tolist())], dtype=np.int64)
        self.n_groups = np.diff(np.searchsorted(cuts, text_ends, "right"), prepend=0)
        self.n_links = sums(self.in_a * self.in_b, self.n_groups)

    def group_texts(self) -> list[str]:
        """The groups of each text, as in ``a1,a2|b1;a3|b2,b3``."""
        before_a, before_b = np.cumsum(self.in_a), np.cumsum(self.in_b) - self.in_b
        at_a = np.arange(len(self.a)) + before_b[self.of_a]
        at_b = np.arange(len(self.b)) + before_a[self.of_b]
        ids, signs = np.empty(len(self.a) + len(self.b), dtype=np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = self.a, self.b
        signs[at_a[np.cumsum(self.in_a) - 1]] = ord("|")
        signs[at_b[np.cumsum(self.in_b) - 1]] = ord(";")
        digits, start, length = decimals(1 << int(ids.max(initial=1)).bit_length())
        data = gather(digits, start[ids], length[ids])
        data[np.cumsum(length[ids]) - 1] = signs
        ends = np.cumsum(sums(length[ids], self.n_a + self.n_b)).tolist()
        data = data.tobytes().decode("ascii")
        return [data[a : max(a, b - 1)] for a, b in zip([0, *ends], ends)]

    def linked(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(pair, text, times) of the links; ``pair`` is first id * ``size`` + second id."""
        # An id that repeats within a group takes part once, with its count.
        both = [np.unique(g << 32 | ids, return_counts=True) for g, ids in ((self.of_a, self.a), (self.of_b, self.b))]
        (key_a, times_a), (key_b, times_b) = both
        in_b = np.bincount(key_b >> 32, minlength=len(self.in_b))
        start_b, text = np.cumsum(in_b) - in_b, np.repeat(np.arange(len(self.n_groups)), self.n_groups)
        partners = in_b[key_a >> 32]
        for x, y in slices(partners, RUN_RECORDS):
            n = partners[x:y]
            left = np.repeat(np.arange(x, y), n)
            group = key_a[left] >> 32
            right = start_b[group] + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            pair = (key_a[left] & 0xFFFFFFFF) * size + (key_b[right] & 0xFFFFFFFF)
            yield pair, text[group], times_a[left] * times_b[right]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes."""
    return zstandard.compress(numbers.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """What ``packed`` was given."""
    return np.frombuffer(zstandard.decompress(data), dtype=kind)


def pack_pairs(pairs: np.ndarray) -> bytes:
    """Ascending pairs, as compressed steps."""
    return packed(np.diff(pairs, prepend=0))


def unpack_pairs(data: bytes) -> np.ndarray:
    """What ``pack_pairs`` was given."""
    return np.cumsum(unpacked(data, np.int64))


class Run:
    """The records that a task has collected since it last gave some away."""

    def __init__(self, number: int, size: int):
        self.number, self.size, self.documents, self.held = number, size, 0, 0
        self.records: list[np.ndarray] = []
        self.times: list[np.ndarray] = []

    def add(self, pair: np.ndarray, text: np.ndarray, times: np.ndarray) -> None:
        self.records.append(pair << PLACE_BITS | (self.documents + text))
        self.times.append(times.astype(np.int32))
        self.held += len(pair)

    def parts(self) -> list[dict]:
        """One row for each part that has records."""
        records, times = np.concatenate(self.records), np.concatenate(self.times)
        self.records, self.times = [], []
        order = np.argsort(records)
        records, times = records[order], times[order]
        first = np.flatnonzero(np.r_[True, records[1:] != records[:-1]])
        records, times = records[first], np.add.reduceat(times, first, dtype=np.int64)
        part = ((records >> PLACE_BITS) // self.size % PARTS).astype(np.uint8)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=PARTS))
        rows = []
        for p, (a, b) in enumerate(zip([0, *ends], ends)):
            if a < b:
                own = records[order[a:b]]
                pairs, holders = np.unique(own >> PLACE_BITS, return_counts=True)
                places = (own & ((1 << PLACE_BITS) - 1)).astype(np.int32)
                blobs = pack_pairs(pairs), packed(holders), packed(places), packed(times[order[a:b]])
                rows.append({"run": self.number, "part": p} | dict(zip(("pairs", "holders", "places", "times"), blobs)))
        return rows


def align_task(vocabularies: tuple[Broadcast, Broadcast]) -> Callable:
    """The function that turns batches of documents into rows of documents and of runs."""
    schema = arrow_schema(ROW)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = codecs(*(v.value for v in vocabularies))
        size, number = len(second.token_length), TaskContext.get().partitionId() << 32
        run = Run(number, size)
        for batch in batches:
            ids, texts = batch.columns
            for x, y in slices(text_sizes(texts), SLICE_BYTES):
                found = Alignment(texts[x:y].to_pylist(), first, second)
                n = y - x
                columns = {
                    "run": np.full(n, run.number), "place": np.arange(run.documents, run.documents + n), "doc_id": ids[x:y],
                    "n_a": found.n_a, "n_b": found.n_b, "n_groups": found.n_groups, "n_links": found.n_links,
                    "groups": found.group_texts(),
                }
                arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)
                for some in found.linked(size):
                    run.add(*some)
                run.documents += n
                if run.held >= RUN_RECORDS or run.documents >= 1 << (PLACE_BITS - 1):
                    yield from given(run)
                    run = Run(run.number + 1, size)
        yield from given(run)

    def given(run: Run) -> Iterator[pa.RecordBatch]:
        if run.held:
            yield pa.RecordBatch.from_pylist(run.parts(), schema=schema)

    return rows


def id_runs(pairs: np.ndarray, counts: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first id, pairs, counts) for one first id after the other."""
    cuts = np.flatnonzero(np.diff(pairs // size, prepend=-1))
    for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(pairs)]):
        yield int(pairs[a]) // size, pairs[a:b], counts[a:b]


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pairs, counts) of sorted runs together, for one first id after the other."""
    sources = [id_runs(*run, size) for run in runs]
    heap = [(*head, k) for k, s in enumerate(sources) if (head := next(s, None))]
    heap = [(first, k, pairs, counts) for first, pairs, counts, k in heap]
    heapq.heapify(heap)
    while heap:
        first, some = heap[0][0], []
        while heap and heap[0][0] == first:
            _, k, pairs, counts = heap[0]
            some.append((pairs, counts))
            head = next(sources[k], None)
            if head:
                heapq.heapreplace(heap, (head[0], k, *head[1:]))
            else:
                heapq.heappop(heap)
        if len(some) == 1:
            yield some[0]
            continue
        pairs, at = np.unique(np.concatenate([p for p, _ in some]), return_inverse=True)
        counts = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(counts, at, np.concatenate([c for _, c in some]))
        yield pairs, counts


def merged_counts(runs: DataFrame, n_runs: int, size: int) -> DataFrame:
    """(part, pairs, holders, highest): documents of every pair, and the most that its first id has with any partner."""

    def merge(rows: pa.Table) -> pa.Table:
        held = [(unpack_pairs(p), unpacked(h, np.int64)) for p, h in zip(rows["pairs"].to_pylist(), rows["holders"].to_pylist())]
        pairs, counts, highest = [], [], []
        for some, n in merge_runs(held, size):
            pairs.append(some)
            counts.append(n)
            highest.append(np.full(len(n), n.max()))
        row = [rows["part"][0].as_py(), pack_pairs(np.concatenate(pairs))]
        row += [packed(np.concatenate(x)) for x in (counts, highest)] + [rows["bundle"][0].as_py()]
        return pa.Table.from_pylist([dict(zip([*OF_COUNT, "run"], row))], schema=arrow_schema([*OF_COUNT, "run"]))

    while True:
        n_runs = -(-n_runs // FAN_IN)
        dealt = runs.select("part", "pairs", "holders", bundle(n_runs))
        merged = dealt.groupBy("part", "bundle").applyInArrow(merge, spark_schema([*OF_COUNT, "run"]))
        runs, _ = materialize(merged, "pair-counts")
        if n_runs <= 1:
            return runs.drop("run")


def bundle(n: int) -> Column:
    """Deals runs over ``n`` bundles."""
    return F.pmod(F.xxhash64("run"), F.lit(max(n, 1))).alias("bundle")


def document_sums(runs: DataFrame, totals: DataFrame, n_runs: int) -> DataFrame:
    """(run, place, n_best, count_sum) of every document that has links."""
    bundles = -(-n_runs // FAN_IN)

    def send_back(rows: pa.Table, counts: pa.Table) -> pa.Table:
        total = counts.to_pylist()[0]
        pairs, holders, highest = unpack_pairs(total["pairs"]), *(unpacked(total[c], np.int64) for c in ("holders", "highest"))
        out = []
        for row in rows.to_pylist():
            at = np.searchsorted(pairs, unpack_pairs(row["pairs"]))
            at = np.repeat(at, unpacked(row["holders"], np.int64))
            places, times = unpacked(row["places"], np.int32), unpacked(row["times"], np.int64)
            best, summed = (np.zeros(int(places.max()) + 1, dtype=np.int64) for _ in range(2))
            np.add.at(best, places, times * (holders[at] == highest[at]))
            np.add.at(summed, places, times * holders[at])
            out.append({"run": row["run"], "best": packed(best), "summed": packed(summed)})
        return pa.Table.from_pylist(out, schema=arrow_schema(["run", "best", "summed"]))

    def add_up(rows: pa.Table) -> pa.Table:
        found = [[unpacked(x, np.int64) for x in rows[c].to_pylist()] for c in ("best", "summed")]
        both = np.zeros((2, max(map(len, found[0]))), dtype=np.int64)
        for into, some in zip(both, found):
            for x in some:
                into[: len(x)] += x
        n = both.shape[1]
        run = pa.array(np.full(n, rows["run"][0].as_py()))
        return pa.table({"run": run, "place": np.arange(n, dtype=np.int32), "n_best": both[0], "count_sum": both[1]})

    dealt = runs.withColumn("bundle", bundle(bundles)).groupBy("part", "bundle")
    copies = totals.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(max(bundles, 1) - 1)).cast("array<long>")))
    parts = dealt.cogroup(copies.groupBy("part", "bundle")).applyInArrow(send_back, spark_schema(["run", "best", "summed"]))
    return parts.groupBy("run").applyInArrow(add_up, spark_schema(["run", "place", "n_best", "count_sum"]))


def align_tokens(
    docs: DataFrame, first: Broadcast, second: Broadcast, groups: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    ``first`` is a byte-level vocabulary in the ``tokenizers`` format, ``second`` a sentencepiece
    model. ``n_best`` counts the links whose pair is the most common one of its first id, and
    ``count_sum`` adds up the counts of all links. ``groups`` says what to keep of each
    document's groups, by default their whole text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align_task((first, second)), spark_schema(ROW))
    rows, _ = materialize(rows.withColumn("groups", groups(F.col("groups"))), "aligned-tokens")
    runs = rows.filter("part is not null").select(OF_RUN)
    found = rows.filter("part is null").select(OF_TEXT)
    n_runs = runs.select("run").distinct().count()
    size = SentencePieceProcessor(model_proto=second.value).get_piece_size()
    totals = merged_counts(runs, n_runs, size)
    sums_back = document_sums(runs, totals, n_runs)
    none = {"n_best": 0, "count_sum": 0}
    return found.join(sums_back, ["run", "place"], "left").na.fill(none).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )
