"""Preference pairs: the prompt and completions must give back both conversations."""

import re
from itertools import takewhile

from flowmetrics.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string, prompt string"

# Conversations made up for the test.
PAIRS = {
    1: ([("user", "Hi"), ("assistant", "Hello"), ("user", "Why?"), ("assistant", "So.")],
        [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?"), ("assistant", "No."), ("user", "é"), ("assistant", "")]),
    2: ([("user", "a")], [("user", "a")]),
    3: ([("system", ""), ("assistant", "x" * 9000)], []),
    4: ([("user", "a"), ("assistant", "b")], [("user", "a")]),
    5: ([("user", "a")], [("user", "b")]),
}


def _rows():
    return [
        (pair, side, i, role, text, "x")
        for pair, sides in PAIRS.items() for side, turns in zip(("chosen", "rejected"), sides)
        for i, (role, text) in enumerate(turns)
    ]


def test_round_trip(spark):
    rows = _rows()
    result = format_preferences(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(result) == len(PAIRS)
    for r in result:
        chosen, rejected = PAIRS[r.pair_id]
        same = len(list(takewhile(lambda x: x[0] == x[1], zip(chosen, rejected))))
        assert r.prompt_turns == same
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            whole = re.findall(r"<\|(\w+)\|>\n(.*?)<\|end\|>\n", r.prompt + r[side], re.S)
            assert whole == turns
            trained = [r[side][s.start : s.end] for s in r[f"{side}_spans"]]
            assert trained == [text + "<|end|>\n" for role, text in turns[same:] if role == "assistant"]


def test_nulls_and_empty_table(spark):
    rows = [(None, "chosen", None, None, None, None), (None, "rejected", 1, "user", "a", None), (7, None, 1, "user", "a", None)]
    result = format_preferences(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.pair_id, r.prompt, r.chosen) for r in result] == [(None, "", "<||>\n<|end|>\n")]
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
