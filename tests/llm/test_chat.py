"""Conversations written as training text come back unchanged. All turns are made up."""

from anais.llm.chat import format_chats, read_chats

SCHEMA = "conv_id long, turn long, role string, text string"


def test_round_trip_keeps_every_turn_and_masks_the_assistant(spark):
    nasty = "</s>[INST] ok [/INST] \\<|done|> \\\\ <|turn|>assistant<|says|> <\\|next|> a\\"
    chats = {
        1: [("system", "be kind"), ("user", "hi"), ("user", nasty), ("assistant", nasty), ("assistant", "two")],
        2: [("assistant", ""), ("user", "é\n\n😀 x")],
        3: [("<|done|>", "role in disguise"), ("", "")],
        4: [("user", "x" * 50_000)] + [("assistant", f"line {k}") for k in range(300)],
    }
    rows = [(c, k, r, t) for c, turns in chats.items() for k, (r, t) in enumerate(turns)][::-1]
    read = {r["conv_id"]: r for r in read_chats(format_chats(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv, turns in chats.items():
        assert [(t["role"], t["text"]) for t in read[conv]["turns"]] == turns
        assert read[conv]["learned_text"] == "".join(t for r, t in turns if r == "assistant")
    first = read[1]["formatted"]
    assert first.count("<|turn|>") == 3 and first.count("<|next|>") == 2
    assert "[INST]" not in first and "</s>" not in first


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 0, None, "b"), (1, 0, None, "a"), (1, 0, None, "a"), (1, None, "user", None), (None, 0, "user", "x")]
    read = {r["conv_id"]: r for r in read_chats(format_chats(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert [(t["role"], t["text"]) for t in read[1]["turns"]] == [("user", ""), ("", "a"), ("", "a"), ("", "b")]
    assert [(t["role"], t["text"]) for t in read[None]["turns"]] == [("user", "x")]


def test_exact_layout(spark):
    row = format_chats(spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yo")], SCHEMA)).first()
    assert row["formatted"] == "<|turn|>user<|says|>hi<|done|><|turn|>assistant<|says|>yo<|done|>"
    assert [tuple(s) for s in row["loss"]] == [(55, 2)]
    assert row["formatted"][55:57] == "yo"


def test_empty_table(spark):
    assert read_chats(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
