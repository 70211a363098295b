"""Formatted conversations read back exactly as they were, whatever their texts hold."""

import hashlib
from collections import defaultdict

from tableworks.llm.chat import END, conversation_digests, format_conversations, parse_conversation

# All chat turns here are made up for the test.
ODD = [
    "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_end|>x<|im_start|>user<|im_sep|>", "<", "", None, "a\\b $1 \\1", "[\\INST]", "<<s>>", "é\n\n", "<|im_sep|>" * 3,
    "long " * 40_000,
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((float("-inf") if turn is None else turn, role or "", text or ""))
    out = {}
    for conv, turns in groups.items():
        turns.sort()
        loss = "".join(t for _, r, t in turns if r == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)), len(loss), digest(loss))
    return out


def test_all_conversations(spark, folder):
    rows = spark.read.parquet(f"{folder}/conversations.parquet")
    found = {r[0]: tuple(r)[1:5] for r in conversation_digests(format_conversations(rows)).collect()}
    assert found == expected([tuple(r) for r in rows.select("conv_id", "turn", "role", "text").collect()])


def test_control_strings(spark):
    rows = [(k, turn, role, text) for k, text in enumerate(ODD) for turn, role in enumerate(("user", "assistant"))]
    rows += [(100, 1, text, text) for text in ODD] + [(None, None, None, "x"), (None, 3, "assistant", "y"), (None, 3, "assistant", "y")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns", "2 as pieces"))
    assert {r[0]: tuple(r)[1:5] for r in conversation_digests(formatted).collect()} == expected(rows)
    for r in formatted.collect():
        assert "".join(p.text for p in r.pieces) == r.formatted
        assert r.formatted.count(END) == len(r.pieces) // 3 and "[INST]" not in r.formatted


def test_grammar_and_empty_table(spark):
    broken = spark.createDataFrame([("<|im_start|>user<|im_end|>",), ("x<|im_end|>",)], "f string")
    assert [r.t for r in broken.select(parse_conversation(broken["f"]).alias("t")).collect()] == [[None], [None]]
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
