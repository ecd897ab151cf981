"""Runs of the language-model operators over whole stored tables.

Each function reads its table from ``data_dir`` and returns one row per
document, vector or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anais.llm.bpe import decode_bpe, encode_bpe
from anais.llm.language_id import identify_language, in_training_fold, train_language_model
from anais.llm.manifest import build_manifest, fold, record_digest, siblings
from anais.llm.metric_search import LARGEST, top_inner_products
from anais.llm.minhash import minhash_duplicates
from anais.llm.mixing import mix_documents
from anais.llm.near_duplicates import near_duplicates
from anais.llm.quality_classifier import grade_text, train_grade_model
from anais.llm.quality_rules import judge_documents
from anais.llm.token_alignment import align_tokens
from anais.llm.token_counts import count_tokens
from anais.llm.vocabulary import share_vocabulary
from anais.llm.warc import read_archives, write_archives
from anais.session import materialize, scratch_path

# Documents with more tokens than this do not fit one training sequence.
TOKEN_LIMIT = 2048


def bpe_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document, encoded and decoded again."""
    vocabulary = share_vocabulary(docs.sparkSession, "byte_bpe_50k.json")
    ids = docs.select("doc_id", encode_bpe(F.col("text"), vocabulary).alias("ids"))
    both = ids.select("doc_id", "ids", decode_bpe(F.col("ids"), vocabulary).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level vocabulary."""
    return bpe_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document, for the word-based vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = share_vocabulary(spark, "word_bpe_49k.json")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge_documents(docs, carry=["doc_id"]).select(
        "doc.doc_id", *[F.col(m).cast("long").alias(m) for m in measures], "base_failed", "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document; a fifth of them is kept out of the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.filter(in_training_fold(F.col("doc_id"))))
    found = docs.select("doc_id", identify_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id",
        (~in_training_fold(F.col("doc_id"))).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by near-equal sets of 3-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, expected_grade, p_clean, p_good, kept) of every document.

    Ratings are 0 for toxic, 1 for poor and 2 for good documents. Documents that are more likely
    toxic than not are not kept.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = train_grade_model(docs, labels.select("doc_id", grade.alias("grade")), n_grades=3)
    graded = docs.select("doc_id", grade_text(F.col("text"), model).alias("g"))
    return graded.select(
        "doc_id",
        F.col("g.expected").alias("expected_grade"),
        F.get("g.reach", 0).alias("p_clean"),
        F.get("g.reach", 1).alias("p_good"),
        (F.get("g.reach", 0) >= 0.5).alias("kept"),
    )


# Long and short documents get equal weight; English gets half of each.
DOMAIN_WEIGHTS = {("long",): 0.5, ("short",): 0.5, ("long", "en"): 0.5, ("short", "en"): 0.5}
LONG_WORDS = 1000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def mixed_documents(docs: DataFrame, budget_share: float, max_epochs: int, words: Column | None = None) -> DataFrame:
    """Mix documents by length class, language and source; ``words`` is their length, by default counted in the text."""
    words = word_count(F.col("text")) if words is None else words
    domain = F.when(words >= LONG_WORDS, "long").otherwise("short")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mix_documents(docs, levels, words, budget_share, DOMAIN_WEIGHTS, max_epochs)


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, epoch, domain, lang, source, n_words) of the documents that the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # The mix reads its rows several times, so words are counted once.
    sized, _ = materialize(docs.select("doc_id", "lang", "source", word_count(F.col("text")).alias("n_words")), "document-lengths")
    mixed = mixed_documents(sized, budget_share=0.8, max_epochs=3, words=F.col("n_words"))
    n_words = F.col("tokens").cast("int").alias("n_words")
    return mixed.select("doc.doc_id", "epoch", "levels.domain", "doc.lang", "doc.source", n_words)


def without_gaps(records: DataFrame) -> DataFrame:
    """The records of archives that must be whole; a gap fails the job and is named."""
    gap = F.concat_ws(" ", F.lit("unreadable bytes from"), "start", F.lit("to"), "stop", F.lit("in"), "file")
    return records.filter(F.when(F.col("type") == "gap", F.raise_error(gap).cast("boolean")).otherwise(True))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every page, read back from its archive.

    Fails if the archive has a gap, since a page would be missing.
    """
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(record_id: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record_id}, '<urn:page:(.*)>', 1) as bigint)")

    return without_gaps(read_archives(spark, path, with_payload=False)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def quantised(vector: Column, steps: int = 256) -> Column:
    """array<bigint>: every component in whole steps; null if a component is null or not finite.

    Components beyond ``LARGEST`` steps count as that many.
    """
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    low, high = F.lit(-float(LARGEST)), F.lit(float(LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(low, F.least(high, x.cast("double") * steps)))))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the 5 best matches of every fiftieth vector among all others."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    rows = rows.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(rows, F.col("vec_id") % 50 == 0, k=5).select("query_id", "rank", "vec_id", "score")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): the manifest of all documents by language.

    To show that proofs catch a change, some documents (those whose id has a checksum divisible
    by 7) are checked with one character more in ``n_chars`` than the manifest was built on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    fields = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    seen = F.when(changed, record_digest(*(fields | {"n_chars": F.col("n_chars") + 1}).values()))
    leaves = docs.select("doc_id", "lang", record_digest(*fields.values()).alias("leaf"), seen.alias("seen"))
    built = build_manifest(leaves, tree="lang", order="doc_id", leaf="leaf")
    checked = built.withColumn("folded_root", fold(F.coalesce("row.seen", "row.leaf"), F.col("steps")))
    proof = F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256")
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    return checked.select("row.doc_id", "row.leaf", "subroot", "root", proof, "folded_root", verified)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): byte-level tokens against pieces."""
    vocabularies = (share_vocabulary(spark, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokens(docs, *vocabularies, groups=lambda text: F.when(text == "", "").otherwise(F.sha2(text, 256))).withColumnRenamed(
        "groups", "groups_sha256"
    )


def minhash_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): near copies by 5-word shingles; one document of each component is kept."""
    found = minhash_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
