from hypothesis import given, settings
from hypothesis import strategies as st

from eventide.llm.chat import final_messages, read_back, render

EVENTS = "conv_id long, message int, seq long, kind string, role string, text string, log string, formatted string"


def log(spark, rows):
    return spark.createDataFrame([(*r, "l", "f") for r in rows], EVENTS)


def test_events_fold_into_final_messages(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, 1, "message", "user", "Helo"), (1, 0, 9, "edit", None, "Hello"), (1, 0, 10, "delta", None, "!"),
        (1, 1, 2, "message", "assistant", None), (1, 1, 4, "delta", None, "draft"), (1, 1, 5, "regenerate", None, "ignored"),
        (1, 1, 7, "delta", None, "ere"), (1, 1, 6, "delta", None, "Th"), (1, 1, 8, "delta", None, None), (1, 1, 8, "unknown", None, "x"),
        (None, None, None, "delta", None, "a"), (None, None, None, "delta", None, "a"), (2, 0, 1, "message", None, None),
    ]
    found = {(r.conv_id, r.message): (r.role, r.text) for r in final_messages(log(spark, rows)).collect()}
    assert found == {(1, 0): ("user", "Hello!"), (1, 1): ("assistant", "There"), (None, None): ("", "aa"), (2, 0): ("", "")}
    assert final_messages(log(spark, [])).count() == 0


PIECES = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "<s>", "</s>", "[INST]", "[/INST]", "\n", "n", "é🙂", " "]), max_size=12).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(PIECES, st.just("assistant")), PIECES), min_size=200, max_size=300))
def test_any_text_reads_back(spark, turns):
    turns.append(("assistant", "long </s> text " * 20_000))
    messages = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, message int, role string, text string")
    formatted = render(messages)
    got = {r.message: r for r in read_back(formatted).collect()}
    for i, (role, text) in enumerate(turns):
        assert (got[i].role, got[i].text, got[i].loss_text) == (role, text, text if role == "assistant" else "")
        assert sum(got[i].formatted.count(c) for c in ("<s>", "</s>", "[INST]", "[/INST]")) == 2
