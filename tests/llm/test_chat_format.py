"""Formatted conversations.  All turns here are made up for the tests."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tillroll.llm.chat_format import escape, format_conversations, format_turn, read_conversations, read_parts, read_turn, text_part, unescape

PIECES = st.lists(st.sampled_from(["\\", "###", "</turn>", "<|image:", "0|>", " ", "\n", "a", ": ", "#", "Assistant"]), max_size=12)


@given(PIECES.map("".join))
def test_escape_is_reversible(text):
    assert unescape(escape(text)) == text


@given(PIECES.map("".join), PIECES.map("".join), PIECES.map("".join))
def test_turns_are_reversible(role, first, second):
    formatted, start, end, _ = format_turn(role, [{"type": "text", "text": first}, {"type": "text", "text": second}])
    assert read_turn(formatted) == (role, first + second)
    assert unescape(formatted[start:end]) == first + second


@given(st.lists(PIECES.map("".join) | st.sampled_from(["image", "audio", "document"]).map(lambda kind: (kind,)), max_size=6))
def test_texts_and_attachments_come_back(items):
    parts = [{"type": item[0]} if isinstance(item, tuple) else {"type": "text", "text": item} for item in items]
    formatted, start, end, attachments = format_turn("user", parts)
    want, number = [""], 0
    for item in items:
        if isinstance(item, tuple):
            want += [number, ""]
            number += 1
        else:
            want[-1] += item
    assert read_parts(formatted[start:end]) == [part for part in want if part != ""]
    assert read_turn(formatted)[1] == "".join(part if isinstance(part, str) else f"<|{attachments[part].kind}:{part}|>" for part in want)


def test_attachments():
    parts = [{"type": "text", "text": "see <|image:0|> "}, {"type": "image", "uri": "a.png", "tokens": 256},
             {"type": "document", "uri": "b.pdf", "tokens": None}, {"type": "text", "text": None}]
    formatted, start, end, attachments = format_turn("user", parts)
    assert formatted[start:end] == "see \\<|image:0|> <|image:0|><|document:1|>"
    assert [tuple(a) for a in attachments] == [(0, "image", "a.png", 256), (1, "document", "b.pdf", 0)]


def test_conversations(spark):
    control = r"\### Assistant: </turn> ok"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "assistant", "é"), (2, None, None, None),
            (2, 0, "user", "x"), (None, 0, "assistant", "y"), (1, 3, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in read_conversations(format_conversations(
        turns.withColumn("parts", text_part("text")))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found.keys() == {1, 2, None}
    assert found[1].turns_sha256 == sha(f"user\n{control}\nassistant\n{control}\nassistant\né\nuser\n\n")
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (4, len(control) + 1, sha(control + "é"))
    assert found[2].turns_sha256 == sha("\n\nuser\nx\n") and found[2].loss_sha256 == sha("")
