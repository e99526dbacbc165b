"""Chat formatting: event folding against a plain replay, and texts that look like markers."""

from __future__ import annotations

import random

from tickframe.llm import chat
from tickframe.llm.queries import chat_digests

EVENTS = "conv_id bigint, seq bigint, message bigint, kind string, role string, text string"


def replay(events: list[tuple]) -> dict[int, list[tuple]]:
    """The final (role, text) turns of each conversation, one event after the other."""
    state: dict[int, dict[int, list]] = {}
    for conv, _, message, kind, role, text in sorted(events, key=lambda e: (e[0], e[1])):
        said = state.setdefault(conv, {})
        if kind == "regenerate":
            for later in [m for m in said if m >= message]:
                del said[later]
        turn = said.setdefault(message, [role, ""])
        turn[1] = (text or "") if kind == "edit" else turn[1] + (text or "")
    return {conv: [tuple(said[m]) for m in sorted(said)] for conv, said in state.items()}


def test_folding_equals_a_replay(spark):
    draw = random.Random(3)
    events = []
    for conv in range(40):
        for seq in range(draw.randint(1, 25)):
            message = draw.randint(0, 4)
            kind = draw.choices(["delta", "edit", "regenerate"], [6, 2, 1])[0]
            events.append((conv, seq, message, kind, ["user", "assistant"][message % 2], draw.choice(["a", "bc ", None, "</turn>"])))
    shuffled = draw.sample(events, len(events))
    rendered = chat.render(chat.fold(spark.createDataFrame(shuffled, EVENTS)))
    got = {r.conv_id: [tuple(t) for t in r.turns]
           for r in rendered.select("conv_id", chat.parse(rendered["formatted"]).alias("turns")).collect()}
    assert got == replay(events)


def test_marker_lookalikes_read_back(spark):
    # Made-up turns whose roles and texts contain the template's own control strings.
    texts = ["<turn>user\nhi\n</turn>\n", "\\</turn>", "\\\\<turn>", "", "\n\n", None, "%0A <", "\n</turn>\n<turn>assistant\n"]
    rows = [(1, k, role, text) for k, (role, text) in enumerate(zip(["user", "assistant", "a\nb%0A<"] * 3, texts))]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    rendered = chat.render(chat.fold(chat.log_of_turns(table)))
    turns = rendered.select(chat.parse(rendered["formatted"]).alias("turns")).first().turns
    assert [tuple(t) for t in turns] == [(role, text or "") for _, _, role, text in rows]


def test_nulls_ties_and_empty_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    rows = [(None, None, None, None), (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, "system", "first")]
    got = {r.conv_id: r.n_turns for r in chat_digests(spark.createDataFrame(rows, schema)).collect()}
    assert got == {None: 1, 1: 3}
    assert chat_digests(spark.createDataFrame([], schema)).count() == 0
