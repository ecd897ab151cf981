"""From raw documents to token ids for training.

The stages run in order. Each works on all that its predecessor kept, stored as
Parquet in the shared work folder, so a lost executor costs at most part of one stage. What a
stage has written on the way is removed when the next one begins:

1. ``language_id`` drops documents whose language is not clear.
2. ``quality_rules`` drops short and repetitive documents, and hosts full of failures.
3. ``near_duplicates`` keeps one document of each group of near copies.
4. ``source_mix`` brings length classes, languages and sources to their target weights.
5. ``bpe_encoding`` gives the token ids of each document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.llm.bpe import encode_bpe
from anais.llm.language_id import identified_documents
from anais.llm.near_duplicates import without_near_duplicates
from anais.llm.quality_rules import passing_documents
from anais.llm.queries import mixed_documents
from anais.llm.vocabulary import share_vocabulary
from anais.session import materialize, noted_scratch, remove_own_path

# Near copies share four fifths of their 5-word shingles.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
BUDGET_SHARE = 0.8

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Intermediate tables of the latest stage. Its result still reads them until it is stored.
LEFT: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Remove the intermediate tables of the stage before, whose result is stored by now."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        while LEFT:
            remove_own_path(spark, LEFT.pop())
        with noted_scratch() as made:
            found = stage(spark, docs, data_dir)
        LEFT.extend(made)
        return found

    return run_stage


@tidy
def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language."""
    return identified_documents(docs)


@tidy
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules, from hosts that do."""
    return passing_documents(docs)


@tidy
def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


@tidy
def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mix, none of them twice."""
    return mixed_documents(docs, BUDGET_SHARE, max_epochs=1).select("doc.*")


@tidy
def bpe_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens) of every document."""
    vocabulary = share_vocabulary(spark, "byte_bpe_50k.json")
    return docs.select("doc_id", encode_bpe(F.col("text"), vocabulary).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language_id", language_id),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
