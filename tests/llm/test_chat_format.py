import hashlib

from signalframe.llm.chat_format import CONTROL_STRINGS, format_conversations

EVENT = "conv_id long, turn long, message long, sequence long, kind string, role string, text string, formatted string, log int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def check(spark, events, conversations):
    rows = {r.conv_id: r for r in format_conversations(spark.createDataFrame([(*e, "x", 1) for e in events], EVENT)).collect()}
    assert set(rows) == set(conversations)
    for i, turns in conversations.items():
        trained = "".join(text for role, text in turns if role == "assistant")
        row = rows[i]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), digest(trained))
        assert row.formatted_chars == len(row.formatted)
    return rows


def test_events_fold_into_final_messages(spark):
    # a made-up log, out of order
    events = [
        (1, 1, 11, 5, "delta", None, "is fine."),
        (1, 0, 10, 0, "message", "user", "How is it?"),
        (1, 1, 11, 1, "message", "assistant", "It "),
        (1, 1, 11, 2, "delta", None, "was bad"),
        (1, 1, 11, 4, "regenerate", None, "It "),
        (1, 2, 12, 1, "delta", "user", "never "),
        (1, 2, 12, 2, "delta", "user", "begun"),
        (1, 3, 13, 1, "message", "assistant", "old"),
        (1, 3, 13, 2, "edit", "assistant", "new"),
        (1, 3, 13, 3, "delta", "assistant", None),
    ]
    check(spark, events, {1: [("user", "How is it?"), ("assistant", "It is fine."), ("user", "never begun"), ("assistant", "new")]})


def test_texts_that_look_like_marks_come_back(spark):
    # made-up texts that try to break out of their turn
    texts = [*CONTROL_STRINGS, "".join(CONTROL_STRINGS) * 2, "\\", "\\\\<s>\\", "<\\s>", "<<s>", "[[INST]", "<|turn|<|turn|>>", "\n", " ", "🙂<|end|>é\x00", "$1 \\Q\\E", "a" * 300_000]
    events, expected = [], {}
    for i, text in enumerate(texts):
        events += [(i, 0, 0, 0, "message", text, text), (i, 1, 1, 0, "message", "assistant", text)]
        expected[i] = [(text, text), ("assistant", text)]
    for row in check(spark, events, expected).values():
        assert row.formatted.count("<|turn|>") == 2 and "[INST]" not in row.formatted and "</s>" not in row.formatted


def test_null_repeated_and_missing_rows(spark):
    events = [(1, None, 1, 0, "message", None, None), (1, 5, 2, 0, "message", "assistant", "b"), (1, 5, 3, 0, "message", "assistant", "a"), (None, 0, 0, None, None, "user", "x")]
    check(spark, events, {1: [("", ""), ("assistant", "a"), ("assistant", "b")], None: [("user", "x")]})
    check(spark, [], {})
