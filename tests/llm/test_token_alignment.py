"""Links between two tokenizers' tokens against every pair of tokens, on made-up texts."""

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from anais.llm import token_alignment
from anais.llm.token_alignment import PieceCodec, align_tokens
from anais.llm.vocabulary import byte_letters, share_vocabulary

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    signs = "aabcdehilmnorstuvx    \n\t''.,!?#0129éßñ漢😀 "
    words = "the then there international re-use don't naïve 12345 <s> </s> <unk> <|endoftext|> 漢字 aaaa".split()
    odd = [None, "", " ", "  ", "a", "a ", " a", "a  b   c ", "▁a", "\x00", "x" * 3000, " " * 500, "<|endoftext|>a", "\n\n a"]
    made = ["".join(rng.choice(signs) for _ in range(rng.randrange(120))) for _ in range(100)]
    return odd + made + [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(100)]


def by_definition(texts):
    """Every document's row, from all pairs of its tokens."""
    one, two = Tokenizer.from_file(vocabulary_path(FIRST)), SentencePieceProcessor(model_file=vocabulary_path(SECOND))
    one.encode_special_tokens = True
    byte_of = {letter: b for b, letter in byte_letters().items()}
    aligned = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        spelled_a = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a]
        spelled_b = [
            bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        groups, whole = [], (" " + text).encode() if text else b""
        if b"".join(spelled_a) == whole == b"".join(spelled_b):
            sides, at = ((a, spelled_a), (b, spelled_b)), [0, 0]
            ends = [[sum(map(len, s[: k + 1])) for k in range(len(s))] for s in (spelled_a, spelled_b)]
            for cut in sorted(set(ends[0]) & set(ends[1])):
                stop = [e.index(cut) + 1 for e in ends]
                groups.append([ids[x:y] for (ids, _), x, y in zip(sides, at, stop)])
                at = stop
        aligned.append(groups)
    held = Counter(pair for groups in aligned for pair in {(x, y) for a, b in groups for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    for groups in aligned:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        n_best = sum(held[p] == best[p[0]] for p in links)
        yield sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), n_best, sum(held[p] for p in links), text


def aligned(spark, texts, parts=3):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("run", F.lit("x"))
    return align_tokens(docs.repartition(parts), *(share_vocabulary(spark, n) for n in (FIRST, SECOND)))


def test_links_equal_all_pairs(spark, texts):
    got = {r[0]: tuple(r)[1:] for r in aligned(spark, texts).collect()}
    for k, want in enumerate(by_definition(texts)):
        assert got[k] == want, texts[k]


def test_merging_in_several_passes(spark, texts, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    got = {r[0]: tuple(r)[1:] for r in aligned(spark, texts, 7).collect()}
    assert got == dict(enumerate(by_definition(texts)))


def test_pieces_equal_the_library(texts):
    with open(vocabulary_path(SECOND), "rb") as f:
        content = f.read()
    own, library = PieceCodec(content), SentencePieceProcessor(model_proto=content)
    for text in filter(None, texts):
        assert own.encode([" " + text])[0].tolist() == library.encode(text), text


def test_rows_without_id_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, None)], "doc_id long, text string")
    both = [share_vocabulary(spark, n) for n in (FIRST, SECOND)]
    assert sorted(align_tokens(docs, *both).select("n_links", "count_sum").collect()) == [(0, 0), (2, 4), (2, 4)]
    assert align_tokens(docs.limit(0), *both).count() == 0
