"""Worked pairs of conversations, made up for the test."""

from ledgerloom.llm.preference import format_preferences

SCHEMA = "pair_id long, turn int, role string, text string, side string, said int"
TURN = "<|im_start|>{}\n{}<|im_end|>\n".format


def test_shared_turns_are_rendered_once(spark):
    start = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi é?")]
    chosen = [*start, start[0], (1, 2, "assistant", "Hello!"), (1, 3, "user", "Bye"), (1, 4, "assistant", None), (2, 0, "user", "a"), (3, 0, "user", "same"), (None, 0, "user", "x"), (5, 0, None, "n"), (5, 1, "assistant", "é€")]
    rejected = [*start[::-1], (1, 2, "assistant", "No."), (1, 3, "user", "Bye"), (3, 0, "user", "same"), (4, 1, "assistant", "b"), (5, 0, None, "n"), (5, None, "user", "x")]
    frames = [spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(3) for rows in (chosen, rejected)]
    got = {r["pair_id"]: r for r in format_preferences(*frames).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1]["prompt"] == TURN("system", "Be brief.") + TURN("user", "Hi é?")
    assert got[1]["chosen_completion"] == TURN("assistant", "Hello!") + TURN("user", "Bye") + TURN("assistant", "")
    assert got[1]["rejected_completion"] == TURN("assistant", "No.") + TURN("user", "Bye")
    learned = lambda r, side: [r[f"{side}_completion"][a:b] for a, b in r[f"{side}_learned"]]
    assert learned(got[1], "chosen") == ["Hello!<|im_end|>", "<|im_end|>"]
    assert learned(got[1], "rejected") == ["No.<|im_end|>"]
    assert [tuple(got[2])[1:4], got[2]["rejected_completion"]] == [(0, "", TURN("user", "a")), ""]
    assert tuple(got[3])[1:] == (1, TURN("user", "same"), "", [], "", [])
    assert got[4]["chosen_completion"] == "" and learned(got[4], "rejected") == ["b<|im_end|>"]
    assert got[5]["common_turns"] == 1 and learned(got[5], "chosen") == ["é€<|im_end|>"]


def test_no_rows_and_no_python(spark):
    frame = spark.createDataFrame([], SCHEMA)
    out = format_preferences(frame, frame)
    assert out.collect() == []
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
