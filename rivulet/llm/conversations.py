"""Repair of conversation structure with the fewest edits.

A sound conversation starts with at most one system message and goes on with pairs
of a user and an assistant message. Messages may be kept, given another role, deleted
or inserted, each at a price, and the cheapest edits are found with the Viterbi
algorithm over the role that was spoken last.

Its surviving paths form a tree of back pointers with reference counts. As soon as
all survivors share an ancestor, the edits up to there are final: they are
handed on and forgotten, so that memory holds the unresolved messages only. Paths of equal
cost are compared by their whole unresolved edits. No path's edits begin with all of another's,
because each ends with the edit of a message that both have, so the order of the survivors
and the edits that they add next tell the order of what follows.

Long conversations are cut where every solution agrees. Of messages without faults that take
turns properly, the third and all later ones are kept in any cheapest solution, whatever came
before: not to keep the third means to edit three messages, which costs more than to insert
one message before them and another after them. The parts between such places are repaired
by different tasks.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched
from math import inf
from typing import Iterable, Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rivulet.operators.sequence import Running, ordered_scan
from rivulet.session import store

SPACES = " \t\n\x0b\f\r"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# Who may speak next after nobody, the system, the user and the assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
# What must be inserted after the last message for the conversation to be complete.
ENDINGS = {"": "", "s": "ua", "u": "a", "a": ""}
# What it costs a path with the first last speaker, at most, to follow any way on of one with the second.
DETOURS = {("a", "u"): 3, ("u", "a"): 3, ("a", "s"): 0, ("u", "s"): 3, ("a", ""): 4, ("u", ""): 7}
# A conversation is cut about every so many messages.
PART_MESSAGES = 1000
# Messages in a row that must take turns before a cut.
CALM_MESSAGES = 3
EDITS_PER_BATCH = 10_000
EDITS = pa.schema([("row", pa.int64()), ("place", pa.int64()), ("fault", pa.string()), ("out_of_turn", pa.bool_()),
                   ("edits", pa.string()), ("roles", pa.string()), ("cost", pa.int64())])


class Message(NamedTuple):
    """What the search needs to know of a message. Those of one conversation and part are searched together."""

    row: int
    conversation: object
    part: int | None
    place: int
    initial: str   # of the role
    before: str | None   # initial of the message before
    fault: str | None
    last: bool


@dataclass(eq=False)
class Step:
    """The edits that a surviving path makes at one message; ``refs`` counts the steps that continue it."""

    message: Message
    edits: str
    roles: str
    cost: int
    parent: Step | None
    beside: list[Step]   # this and other survivors' steps at the message
    refs: int = 0


@dataclass
class Search:
    """Survivors by last speaker, as ``(total cost, order among survivors, last step)``, and the unresolved steps."""

    survivors: dict[str, tuple[int, int, Step | None]]
    unresolved: deque[list[Step]] = field(default_factory=deque)


@lru_cache(maxsize=None)
def _moves(speaker: str, initial: str, fault: str | None) -> list[tuple[int, str, str, str]]:
    """``cost, edits, roles, new speaker`` of every way to treat a message after ``speaker``."""
    moves = [(DELETE, "D", "-", speaker)]
    if fault in ("blank", "duplicate"):
        return moves
    penalty = TRUNCATED if fault == "truncated" else 0
    inserted = ""
    for _ in range(3):
        paid = INSERT * len(inserted) + penalty
        for role in FOLLOWS[speaker]:
            if role == initial:
                moves.append((paid, "I" * len(inserted) + "K", inserted + "-", role))
            if role != "s":
                moves.append((paid + REROLE, "I" * len(inserted) + "R", inserted + role, role))
        speaker = FOLLOWS[speaker][-1]
        inserted += speaker
    return moves


def _advance(search: Search, message: Message) -> None:
    """Extend the survivors by one message.

    Of those with the same last speaker the best one survives, unless another could do the same from here on for less.
    """
    best: dict[str, tuple] = {}
    for speaker, (total, order, step) in search.survivors.items():
        for cost, edits, roles, then in _moves(speaker, message.initial, message.fault):
            found = (total + cost, order, edits, roles, cost, step)
            if then not in best or found[:3] < best[then][:3]:
                best[then] = found
    best = {then: found for then, found in best.items()
            if all(other[0] + DETOURS.get((speaker, then), inf) >= found[0] for speaker, other in best.items())}
    orders = {way: i for i, way in enumerate(sorted({found[1:3] for found in best.values()}))}
    before, beside = [step for _, _, step in search.survivors.values() if step], []
    search.survivors = {}
    for speaker, (total, order, edits, roles, cost, parent) in best.items():
        beside.append(Step(message, edits, roles, cost, parent, beside))
        search.survivors[speaker] = (total, orders[order, edits], beside[-1])
        if parent:
            parent.refs += 1
    search.unresolved.append(beside)
    for step in before:
        while step and step.refs == 0:   # nothing continues it, nor what only led to it
            step.beside.remove(step)
            step = step.parent
            if step:
                step.refs -= 1


def _resolved(search: Search) -> Iterator[Step]:
    """The steps that all survivors share, which are no longer held."""
    while search.unresolved and len(search.unresolved[0]) == 1:
        yield search.unresolved.popleft()[0]
        for step in search.unresolved[0] if search.unresolved else ():
            step.parent = None


def _finish(search: Search, last: Message) -> Iterator[Step]:
    """The unresolved steps of the best path, with what it inserts at the end of the conversation."""
    if last.last:
        speaker = min(search.survivors, key=lambda s: (search.survivors[s][0] + INSERT * len(ENDINGS[s]),
                                                       search.survivors[s][1], len(ENDINGS[s])))
    else:
        speaker = last.initial   # the message before a cut is kept
    step = search.survivors[speaker][2]
    if last.last:
        step.edits += "I" * len(ENDINGS[speaker])
        step.roles += ENDINGS[speaker]
        step.cost += INSERT * len(ENDINGS[speaker])
    rest = []
    for _ in search.unresolved:
        rest.append(step)
        step = step.parent
    yield from reversed(rest)


def cheapest_edits(messages: Iterable[Message]) -> Iterator[Step]:
    """The edits of every message, in order. The messages of a part come together, and in their order."""
    search, last = None, None
    for message in messages:
        if last is None or (message.conversation, message.part) != (last.conversation, last.part):
            if last:
                yield from _finish(search, last)
            search = Search({message.before if message.place else "": (0, 0, None)})
        _advance(search, message)
        if not message.last:   # the last one may still get company
            yield from _resolved(search)
        last = message
    if last:
        yield from _finish(search, last)


def _edit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    messages = (Message(*values) for batch in batches for values in zip(*[c.to_pylist() for c in batch.columns]))
    for steps in batched(cheapest_edits(messages), EDITS_PER_BATCH):
        rows = [(m.row, m.place, m.fault, m.place > 0 and f"{m.before}{m.initial}" not in ("su", "ua", "au"),
                 s.edits, s.roles, s.cost) for s in steps for m in [s.message]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), EDITS.types)], schema=EDITS)


def _parts(messages: DataFrame) -> DataFrame:
    """``messages`` with their place in the conversation, the message before, and the part to search."""
    calm = F.col("fault").isNull() & F.col("initial").isin("u", "a")
    takes_turn = F.coalesce(F.col("calm") & F.col("before_calm") & (F.col("before") != F.col("initial")), F.lit(False))
    placed = ordered_scan(
        messages.withColumn("calm", calm), ["conversation"], ["turn", "role", "said", "row"], position="place",
        lags={"before": "initial", "before_calm": "calm"},
        running=[Running("restart", "max", F.when(~takes_turn, F.col("place")))])
    may_cut = (F.col("place") - F.col("restart") >= CALM_MESSAGES) & (F.col("place") >= PART_MESSAGES)
    return ordered_scan(placed, ["conversation"], ["place"], leads={"after": "row"}, running=[
        Running("part", "max", F.when(may_cut, F.floor(F.col("place") / PART_MESSAGES)))])


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Add to the messages of conversations (``conv_id, turn, role, text``) the edits that repair each conversation.

    - ``place``: the message's place in its conversation, from 0, by ``turn`` (nulls first), then role and text.
    - ``fault``: ``blank`` (no text but white space), ``duplicate`` (role and text came before), ``truncated`` (does
      not end in a full stop, exclamation or question mark) or null; the first that applies.
    - ``out_of_turn``: whether its role may not follow that of the message before.
    - ``edits``: K (kept), R (given another role), D (deleted), and I for each message inserted before or, at the
      conversation's end, after it. Faulty messages other than truncated ones are deleted. Of
      equally cheap repairs, the one whose edits come first in the alphabet is taken.
    - ``cost``: price of these edits, and of leaving a truncated message in.
    - ``repaired``: the messages (``role, text``) that stand here afterwards.

    A role counts by its first letter. Null roles and texts count as empty, null conversation ids as one conversation,
    repeated rows as duplicates. Texts may be of any length, an empty table stays empty, other columns are
    kept, and those with the names above are replaced.
    """
    rows = rows.drop("place", "fault", "out_of_turn", "edits", "cost", "repaired")
    held = store(rows.select(F.struct(*rows.columns).alias("record"), F.monotonically_increasing_id().alias("row")), "messages")
    role, text = (F.coalesce(F.col("record")[c], F.lit("")) for c in ("role", "text"))
    written = F.rtrim(text, F.lit(SPACES))
    messages = held.select(
        "row", F.col("record.conv_id").alias("conversation"), "record.turn", role.alias("role"), F.left(role, F.lit(1)).alias("initial"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256).alias("said"),
        F.when(written == "", "blank").when(~F.right(written, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))
    seen = ordered_scan(messages, ["conversation", "said"], ["turn", "row"], position="seen")
    marked = seen.withColumn("fault", F.when((F.col("seen") > 0) & ~F.col("fault").eqNullSafe("blank"), "duplicate")
                             .otherwise(F.col("fault")))
    edits = (_parts(marked)
             .select("row", "conversation", "part", "place", "initial", "before", "fault", F.col("after").isNull().alias("last"))
             .repartition("conversation", "part").sortWithinPartitions("conversation", "part", "place")
             .mapInArrow(_edit_batches, from_arrow_schema(EDITS)))

    def stands(i: Column) -> Column:
        edit, given = F.substr("edits", i, F.lit(1)), F.when(F.substr("roles", i, F.lit(1)) == "u", "user").otherwise("assistant")
        return (F.when(edit == "I", F.struct(given.alias("role"), F.lit("").alias("text")))
                .when(edit == "R", F.struct(given.alias("role"), F.col("record.text").alias("text")))
                .when(edit == "K", F.struct(F.col("record.role").alias("role"), F.col("record.text").alias("text"))))

    repaired = F.filter(F.transform(F.sequence(F.lit(1), F.length("edits")), stands), lambda m: m.isNotNull())
    return held.join(edits, "row").select("record.*", "place", "fault", "out_of_turn", "edits", "cost", repaired.alias("repaired"))
