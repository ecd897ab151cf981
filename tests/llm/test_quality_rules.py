"""Quality measures against a plain count, and verdicts on hosts."""

import random
import re

from pyspark.sql import functions as F

from anais.llm.quality_rules import judge_documents, passing_documents


def counted(text):
    """The measures of one text, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "one two three four five", "a b c d e " * 2, "x " * 9, "é ü # <p> \x0b z"]
    texts += ["a b c d e f\n a b c d e f\na b c d e f\n" * 3, "word " * 3000]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    rows = [(k, t, "h", "extra") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words string")
    columns = ["doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = {r[0]: tuple(r[1:]) for r in judge_documents(docs).select(*columns).collect()}
    for k, t in enumerate(texts):
        want = counted(t)
        assert got[k] == (*want, want[0] < 10 or 100 * want[4] > 20 * want[0]), t


def test_a_failing_host_takes_its_documents_with_it(spark):
    good = " ".join(f"word{k}" for k in range(40))
    rows = [(k, "short", "bad") for k in range(50)] + [(100, good, "bad")]
    rows += [(200 + k, good, "good") for k in range(60)] + [(300, "short", "tiny"), (301, good, "tiny"), (400, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r[0] for r in passing_documents(docs).select("doc_id").collect()}
    # The small host has one failure in two, which the prior shrinks below the limit.
    assert kept == {*range(200, 260), 301, 400}
    assert passing_documents(docs).columns == docs.columns


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_documents(docs).filter(F.col("kept")).count() == 0
