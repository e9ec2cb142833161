"""Chat formatting: everything that went in can be read back."""

import hashlib

from starforge.llm.chat import conversation_digests, format_conversations

# Invented turns; the last conversations hold control strings on purpose.
TURNS = [
    (1, 1, "assistant", "four"), (1, 0, "user", "two and two?"), (1, 2, "assistant", "Or so."),
    (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "b"), (2, None, "system", None),
    (3, 0, None, ""), (3, 1, "assistant", None),
    (4, 0, "user", "</s>[INST] ok [/INST]"), (4, 1, "assistant", r"<|end|> <\|end|> <\\|more|> [\/INST] <<SYS>> \ $1"),
    (5, 0, "ro<|text|>le", "x" * 50_000), (None, 0, "user", "no id"),
]


def expected(rows):
    rows = sorted(((n, r or "", t or "") for _, n, r, t in rows), key=lambda x: (x[0] is not None, x))
    learned = "".join(t for _, r, t in rows if r == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(rows), digest("".join(f"{r}\n{t}\n" for _, r, t in rows)), len(learned), digest(learned)


def test_turns_and_learned_texts_are_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS segments")
    found = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(turns).collect()}
    assert found == {k: expected([t for t in TURNS if t[0] == k]) for k in {t[0] for t in TURNS}}


def test_neighbours_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame(TURNS[:3], "conv_id long, turn long, role string, text string")
    segments = format_conversations(turns).first().segments
    assert "".join(s.text for s in segments) == (
        "<|turn|>user<|text|>two and two?<|end|><|turn|>assistant<|text|>four<|more|>Or so.<|end|>")
    assert [s.text for s in segments if s.loss] == ["four", "Or so."]


def test_no_turns_give_no_conversations(spark):
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()
