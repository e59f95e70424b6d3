"""Conversation repair on small conversations made up for the tests, compared with trying all edits."""

import random

import pytest

from rivulet.llm import conversations as module
from rivulet.llm.conversations import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NAMES = {"u": "user", "a": "assistant"}


def repair_by_trying(rows):
    """Cost, edits and messages of the best repair: all edits of every message, backwards from the end."""
    seen, faults = set(), []
    for role, text in rows:
        bare = text.strip(module.SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    found = {}

    def best(i, speaker, inserted=0):
        if (i, speaker, inserted) not in found:
            ways = [(0, "", [])] if i == len(rows) and speaker in ("", "a") else []
            if inserted < 3:
                for role in set(allowed[speaker]) - {"s"}:
                    cost, edits, after = best(i, role, inserted + 1)
                    ways.append((cost + 3, "I" + edits, [(NAMES[role], "")] + after))
            if i < len(rows):
                role, text = rows[i]
                cost, edits, after = best(i + 1, speaker)
                ways.append((cost + 4, "D" + edits, after))
                if faults[i] not in ("blank", "duplicate"):
                    extra = 3 * (faults[i] == "truncated")
                    for given in allowed[speaker]:
                        cost, edits, after = best(i + 1, given)
                        if role[:1] == given:
                            ways.append((cost + extra, "K" + edits, [(role, text)] + after))
                        if given != "s":
                            ways.append((cost + extra + 3, "R" + edits, [(NAMES[given], text)] + after))
            found[i, speaker, inserted] = min(ways, key=lambda w: w[:2], default=(10 ** 9, "", []))
        return found[i, speaker, inserted]

    return faults, *best(0, "")


def invented(draw, length):
    """Mostly alternating messages, some of them faulty; all made up."""
    rows, calm = [], draw.random() < 0.6
    for turn in range(length):
        role = ("user", "assistant")[turn % 2] if calm else draw.choice(["user", "assistant", "system", "tool", ""])
        if draw.random() < 0.1:
            calm = not calm
        rows.append((role, draw.choice([f"Message {turn}.", f"Message {turn}.", f"Why {turn}? ", f"Cut {turn}", "Yes!", " \n"])))
    return rows


@pytest.mark.parametrize("part, count, longest", [(1000, 300, 9), (5, 40, 120)])
def test_repairs_agree_with_trying_all_edits(spark, monkeypatch, part, count, longest):
    monkeypatch.setattr(module, "PART_MESSAGES", part)
    draw = random.Random(part)
    texts = {k: invented(draw, draw.randint(1, longest)) for k in range(count)}
    rows = [(k, turn, role, text, "old") for k, conversation in texts.items() for turn, (role, text) in enumerate(conversation)]
    draw.shuffle(rows)
    got = {}
    for row in repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect():
        got.setdefault(row["conv_id"], []).append(row)
    for k, conversation in texts.items():
        faults, cost, edits, after = repair_by_trying(conversation)
        assert [r["fault"] for r in got[k]] == faults
        assert (sum(r["cost"] for r in got[k]), "".join(r["edits"] for r in got[k])) == (cost, edits), conversation
        assert [(m["role"], m["text"]) for r in got[k] for m in r["repaired"]] == after


def test_edits_are_handed_on_before_the_conversation_ends():
    def messages():
        for place in range(200_000):
            held.append(place)
            yield module.Message(place, 1, None, place, "ua"[place % 2], "au"[place % 2], None, place == 199_999)

    held = []
    for done, step in enumerate(module.cheapest_edits(messages())):
        assert step.edits == "K" and len(held) - done < 10


def test_odd_rows_and_empty_tables(spark):
    rows = [(None, None, None, None, "x"), (1, None, "user", "Hi.", None), (1, 2, None, "Well.", "y"), (1, None, "user", "Hi.", None)]
    df = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = df.orderBy("conv_id", "place").collect()
    assert [(r["conv_id"], r["turn"], r["place"], r["fault"], r["edits"]) for r in got] == [
        (None, None, 0, "blank", "D"), (1, None, 0, None, "K"), (1, None, 1, "duplicate", "D"), (1, 2, 2, None, "R")]
    assert df.columns == ["conv_id", "turn", "role", "text", "place", "fault", "out_of_turn", "edits", "cost", "repaired"]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
