"""Quality rules per document and per host, in Spark expressions only.

Every document is measured and tested against simple rules. Then the failures
are added up by host (the document's source). A host's failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to the hosts themselves,
so a host with three documents is not condemned for one. Documents of a host
that still fails a rule most of the time are rejected with it.

Defined results: a null text has no words and fails the rule on length. A null
source is no host, so only the document's own rules count. Repeated rows are
measured one by one. Columns of the input keep their names and never clash with
the measures, which stay in one struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anais.session import materialize

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
# A host is rejected when its shrunken failure rate of some rule is above this.
MAX_HOST_RATE = 0.5
RULES = ["short", "repetitive", "symbols", "dup_lines"]


def with_measures(docs: DataFrame, carry: list[str]) -> DataFrame:
    """(doc struct with the carried columns, host, measures and failed rules) per document.

    Each array that a lambda reads several times is a column of its own, so it
    is built once per document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
        F.col("source").alias("host"),
        text.alias("body"),
        F.array_remove(F.split(text, WHITE), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
    )
    hashed = words.select(
        "doc",
        "host",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        (F.char_length("body") - F.char_length(F.translate("body", SYMBOLS, ""))).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    own = ["doc", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    windows = hashed.select(
        *own,
        F.when(
            F.col("n_words") > WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.col("n_words") - WINDOW),
                lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)]),
            ),
        ).alias("windows"),
    )
    # Most documents repeat no window; only the others sort theirs.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.select(
        *own, F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("i"))))).alias("ordered")
    )

    def found_again(x: Column, j: Column) -> Column:
        before, after = F.get("ordered", j - 1)["hash"], F.get("ordered", j + 1)["hash"]
        return F.when(before.eqNullSafe(x["hash"]) | after.eqNullSafe(x["hash"]), x["i"])

    places = ordered.select(*own, F.sort_array(F.array_compact(F.transform("ordered", found_again))).alias("places"))
    # Each repeated window covers five words, less those that the window before it covers.
    gaps = F.transform("places", lambda p, j: F.least(F.lit(WINDOW), p - F.coalesce(F.get("places", j - 1), p - WINDOW)))
    measured = places.select(
        *own, F.coalesce(F.aggregate(gaps, F.lit(0), lambda a, b: a + b), F.lit(0)).alias("n_repeat_words")
    )
    failed = {
        "short": F.col("n_words") < MIN_WORDS,
        "repetitive": F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT,
        "symbols": F.col("n_symbols") * 100 > F.col("word_chars") * MAX_SYMBOL_PERCENT,
        "dup_lines": F.col("n_dup_lines") * 100 > F.col("n_lines") * MAX_DUP_LINE_PERCENT,
    }
    return measured.withColumns(failed)


def rejected_hosts(measured: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """(host) of every host whose shrunken failure rate of some rule is above ``max_rate``.

    The beta prior of a rule has the mean failure rate of all documents and the
    spread of the hosts' rates (method of moments). Only one row of sums over
    all hosts reaches the driver.
    """
    counts = (
        measured.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(r)).alias(r) for r in RULES])
    )
    hosts, _ = materialize(counts, "host-failures")
    sums = hosts.agg(
        F.sum("n").alias("n"),
        F.sum(F.lit(1)).alias("hosts"),
        *[F.sum(r).alias(r) for r in RULES],
        *[F.sum(F.pow(F.col(r) / F.col("n"), 2)).alias(f"{r}_squares") for r in RULES],
        *[F.sum(F.col(r) / F.col("n")).alias(f"{r}_rates") for r in RULES],
    ).first()
    if not sums["n"]:
        return hosts.select("host")
    over = F.lit(False)
    for rule in RULES:
        mean, among = sums[rule] / sums["n"], sums[f"{rule}_rates"] / sums["hosts"]
        spread = max(sums[f"{rule}_squares"] / sums["hosts"] - among**2, 1e-9)
        strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0)
        over |= (F.col(rule) + strength * mean) / (F.col("n") + strength) > max_rate
    return hosts.filter(over).select("host")


def judge_documents(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Measures, failed rules, base_failed and kept for every document.

    ``doc`` holds the columns named in ``carry`` (default: all). The measures are stored
    once, in the shared work folder: the hosts' rates and the verdicts both read them.
    """
    measured, _ = materialize(with_measures(docs, carry or docs.columns), "document-measures")
    bad = rejected_hosts(measured).withColumn("host_failed", F.lit(True))
    base_failed = F.col("short") | F.col("repetitive")
    return (
        measured.join(bad, "host", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & F.col("host_failed").isNull())
    )


def passing_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    return judge_documents(docs).filter("kept").select("doc.*")
