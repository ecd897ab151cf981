"""Encoding and counting against the tokenizers library, on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anais.llm.bpe import decode_bpe, encode_bpe
from anais.llm.token_counts import count_tokens
from anais.llm.vocabulary import share_vocabulary


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    signs = "aabcdehilmnorsttuvx  \n\t''.,!?#0129éßñΣσ漢😀 "
    odd = [None, "", " ", "a", "'s", "''ll we'll", "aaaaaaa" * 9, "x" * 4000, " " * 700, "ΑΣ ΣΑΣ", "<|endoftext|>a <|endoftext|>"]
    return odd + ["".join(rng.choice(signs) for _ in range(rng.randrange(200))) for _ in range(400)]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string").repartition(3)
    vocabulary = share_vocabulary(spark, "byte_bpe_50k.json")
    rows = docs.select("k", encode_bpe(F.col("text"), vocabulary).alias("ids"))
    rows = {r["k"]: r for r in rows.select("*", decode_bpe(F.col("ids"), vocabulary).alias("back")).collect()}
    own = library("byte_bpe_50k.json")
    for k, text in enumerate(texts):
        assert rows[k]["ids"] == own.encode(text or "", add_special_tokens=False).ids, text
        assert rows[k]["back"] == (text or "")


def test_counts_equal_the_library(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string").repartition(3)
    counted = docs.select("k", count_tokens(F.col("text"), share_vocabulary(spark, "word_bpe_49k.json")).alias("n"))
    own = library("word_bpe_49k.json")
    for k, n in counted.collect():
        assert n == len(own.encode(texts[k] or "", add_special_tokens=False).ids), texts[k]
