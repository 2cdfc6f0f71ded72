"""Preference pairs on conversations made up for the test."""

from __future__ import annotations

from kbpulse.llm.preferences import preference_examples

TURNS = "pair_id long, side string, turn int, role string, text string, prompt string"


def cut(text, spans):
    return [text[s.start : s.start + s.length] for s in spans]


def test_common_start_becomes_the_prompt(spark):
    both = [(1, s, t, r, x, "clash") for s in ("chosen", "rejected") for t, r, x in [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", "Why?")]]
    rows = [*both, both[0], (1, "chosen", 3, "assistant", "So.", ""), (1, "rejected", 3, "assistant", "No", ""), (1, "rejected", 4, "user", None, "")]
    rows += [(2, "chosen", 0, "user", "Same", ""), (2, "rejected", 0, "user", "Same", ""), (3, "chosen", 0, None, "Alone", ""), (None, "chosen", 0, "user", "x", "")]
    got = {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    assert got[1].chosen == "<|im_start|>assistant\nSo.<|im_end|>\n"
    assert got[1].rejected == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert cut(got[1].chosen, got[1].chosen_spans) == ["So.<|im_end|>\n"]
    assert cut(got[1].rejected, got[1].rejected_spans) == ["No<|im_end|>\n"]
    assert (got[2].chosen, got[2].rejected, got[2].chosen_spans) == ("", "", [])
    assert (got[3].prompt, got[3].rejected) == ("", "")


def test_long_conversations_stay_one_example(spark):
    rows = [(1, s, t, "assistant", f"{t}{s if t > 700 else ''}", "") for s in ("chosen", "rejected") for t in range(1000)]
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    (found,) = preference_examples(turns).collect()
    said = {s: [f"<|im_start|>assistant\n{x}<|im_end|>\n" for _, side, _, _, x, _ in rows if side == s] for s in ("chosen", "rejected")}
    assert found.prompt == "".join(said["chosen"][:701])
    assert (found.chosen, found.rejected) == tuple("".join(said[s][701:]) for s in ("chosen", "rejected"))
    assert cut(found.rejected, found.rejected_spans) == [f"{t}rejected<|im_end|>\n" for t in range(701, 1000)]
    assert preference_examples(turns.limit(0)).collect() == []
