"""Repair the turn structure of conversations at the least cost.

A sound conversation has an optional system message and then user and assistant
messages in turn. Repairing one is a shortest path: each message is kept, given
another role or deleted, messages may be inserted, and the state is the role of the
last message so far. A Viterbi pass from the end finds what the rest of the
conversation costs from each state; a pass from the start then follows the cheapest
edits.

Long conversations lie in several pieces, which tasks work on at the same time. Each
piece first guesses the costs behind it. Only differences between the costs of the
states matter, and soon they no longer depend on the guess. Fix-up passes give each
piece the costs that its successor found, and run it again until both runs differ by a
constant only. Passes join ever longer rows of pieces, so their number grows with the
logarithm of a conversation's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.tables import stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SPACE = " \t\n\x0b\f\r"
INITIALS = "sua"
START, SYSTEM, USER, ASSISTANT = range(4)  # the last message so far
AFTER_END = (0, 6, 3, 0)  # the cost of ending in each state
PASS_GROWTH = 16
# Pairs of first letters that may follow each other, and the code of any other letter.
LEGAL = np.isin(np.arange(16), [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
OTHER = 3

Costs = tuple[int, int, int, int]


def _turn(state: int) -> int:
    """The state after a message of the role that is due."""
    return ASSISTANT if state == USER else USER


@lru_cache(None)
def _options(kind: int, state: int) -> list[tuple[str, int, int]]:
    """What can happen to a message: (edits, cost, state after it).

    ``kind`` is 0 for a message that must go, else 1 + 2 x letter + 1 if truncated.
    """
    found = []
    letter, extra = (kind - 1) // 2, TRUNCATED * ((kind - 1) % 2)
    for inserted in range(3):
        edits, cost = "I" * inserted, INSERT * inserted
        found.append((edits + "D", cost + DELETE, state))
        if kind:
            if (letter == 0 and state == START) or letter == _turn(state) - 1:
                found.append((edits + "K", cost + extra, letter + 1))
            found.append((edits + "R", cost + extra + REROLE, _turn(state)))
        state = _turn(state)
    return found


@lru_cache(None)
def _before(kind: int, after: Costs) -> Costs:
    """Costs of the rest from each state, with this message; the smallest is 0."""
    costs = [min(cost + after[to] for _, cost, to in _options(kind, s)) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def _choice(kind: int, after: Costs, state: int) -> tuple[str, int, int]:
    """The cheapest of a message's options, of equal ones the first in ASCII order."""
    return min(_options(kind, state), key=lambda o: (o[1] + after[o[2]], o[0]))


def _rest(kinds: bytes, after: Costs) -> list[Costs]:
    """The costs of the rest behind each message."""
    found = []
    for kind in reversed(kinds):
        found.append(after)
        after = _before(kind, after)
    return found[::-1]


def _trace(kinds: bytes, after: Costs, state: int, last: bool = True) -> tuple[list[str], int, int]:
    """The edits of each message from a state on, their cost, and the final state.

    With ``last`` the conversation ends here, and one more entry holds what it still needs.
    """
    edits, total = [], 0
    for kind, rest in zip(kinds, _rest(kinds, after)):
        edit, cost, state = _choice(kind, rest, state)
        edits.append(edit)
        total += cost
    if last:
        edits.append("I" * (AFTER_END[state] // INSERT))
        total += AFTER_END[state]
    return edits, total, state


def _rerun(kinds: bytes, after: Costs, guessed: Costs, start: Costs) -> Costs:
    """The costs before the first message; ``start`` are those found from ``guessed``."""
    for kind in reversed(kinds):
        if after == guessed:
            return start
        after, guessed = _before(kind, after), _before(kind, guessed)
    return after if after != guessed else start


def _steps(faults: np.ndarray, initials: np.ndarray, first: np.ndarray) -> bytes:
    """The kind of each message; all but the first of equal ones must go."""
    kinds = 1 + 2 * initials + (faults == 2)
    return np.where((faults == 1) | ~first, 0, kinds).astype(np.uint8).tobytes()


def _first_of_equals(hashes: np.ndarray) -> np.ndarray:
    first = np.zeros(len(hashes), np.bool_)
    first[np.unique(hashes, return_index=True)[1]] = True
    return first


def _pieces(messages: DataFrame) -> DataFrame:
    """Conversations in order, each in one row or, where tasks or batches end, several."""
    kind = messages.schema["conversation"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            names = batch.column("conversation")
            same = pc.fill_null(pc.equal(names[1:], names[:-1]), False).to_numpy(zero_copy_only=False)
            same |= (pc.is_null(names[1:]).to_numpy(zero_copy_only=False)
                     & pc.is_null(names[:-1]).to_numpy(zero_copy_only=False))
            starts = np.concatenate([[0], np.flatnonzero(~same) + 1])
            ends = pa.array([*starts, len(batch)], pa.int32())
            yield pa.RecordBatch.from_pydict({"conversation": names.take(pa.array(starts))} | {
                name: pa.ListArray.from_arrays(ends, batch.column(name))
                for name in ("initial", "fault", "hash", "role", "text")})

    ordered = messages.repartitionByRange("conversation", "turn", "role", F.left("text", F.lit(64)))
    return stored(ordered.sortWithinPartitions("conversation", "turn", "role", "text").drop("turn").mapInArrow(
        cut, f"""conversation {kind}, initial array<int>, fault array<int>, hash array<long>,
        role array<string>, text array<string>""").withColumn(
        "piece", F.monotonically_increasing_id()), "conversation-pieces")


def _numbers(batch: pa.RecordBatch, name: str, at: int) -> np.ndarray:
    values = batch.column(name)[at].values
    return np.empty(0, np.int64) if values is None else values.to_numpy().astype(np.int64)


def _stitched(pieces: DataFrame) -> DataFrame:
    """What pieces of conversations in several pieces need to know of the others.

    Per piece: ``first`` (places of messages not seen earlier), ``after`` (costs behind it),
    ``state`` (before it), ``previous`` (letter of the message before it) and ``last``.
    """
    kind = pieces.schema["conversation"].dataType.simpleString()
    several = pieces.groupBy(F.col("conversation").alias("c")).count().where("count > 1")
    parts = stored(pieces.join(several, F.col("conversation").eqNullSafe(F.col("c")), "left_semi").select(
        "conversation", "piece", "initial", "fault", "hash"), "long-conversations")
    seen = parts.select("conversation", "piece", F.posexplode("hash").alias("place", "hash"))
    first = seen.groupBy("conversation", "hash").agg(F.min(F.struct("piece", "place")).alias("f")).groupBy(
        "f.piece").agg(F.collect_list("f.place").alias("first"))

    columns = f"conversation {kind}, piece long, steps binary, after array<int>, start array<int>"

    def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for at in range(len(batch)):
                faults = _numbers(batch, "fault", at)
                new = np.zeros(len(faults), np.bool_)
                new[_numbers(batch, "first", at)] = True
                steps.append(_steps(faults, _numbers(batch, "initial", at), new))
            starts = [_before(s[0], _rest(s, AFTER_END)[0]) for s in steps]
            yield _batch(batch, steps, [AFTER_END] * len(steps), starts)

    def _batch(batch: pa.RecordBatch, steps: list, after: list, starts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "conversation": batch.column("conversation"), "piece": batch.column("piece"),
            "steps": pa.array(steps, pa.binary()), "after": pa.array(after, pa.list_(pa.int32())),
            "start": pa.array(starts, pa.list_(pa.int32()))})

    def fix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, costs = None, AFTER_END
        for batch in batches:
            steps, after, starts = batch.column("steps").to_pylist(), [], []
            for at, kinds in enumerate(steps):
                own = batch.column("conversation")[at].as_py(), batch.column("group")[at].as_py()
                if own != group:
                    group, costs = own, tuple(batch.column("next")[at].as_py() or AFTER_END)
                after.append(costs)
                costs = _rerun(kinds, costs, *(tuple(batch.column(n)[at].as_py()) for n in ("after", "start")))
                starts.append(costs)
            yield _batch(batch, steps, after, starts)

    found = stored(parts.join(first, "piece", "left").mapInArrow(guess, columns), "guessed-costs")
    order = Window.partitionBy("conversation").orderBy(F.desc("piece"))
    size = 1
    while True:
        linked = found.withColumn("next", F.lag("start").over(order))
        if linked.where("next != after").isEmpty():
            break
        size *= PASS_GROWTH
        groups = linked.withColumn("group", F.floor((F.row_number().over(order) - 1) / size))
        found = stored(groups.repartition("conversation", "group").sortWithinPartitions(
            "conversation", "group", F.desc("piece")).mapInArrow(fix, columns), "fixed-costs")

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state behind each piece, for each state before it."""
        for batch in batches:
            pairs = zip(batch.column("steps").to_pylist(), batch.column("after").to_pylist())
            yield pa.RecordBatch.from_pydict({
                "conversation": batch.column("conversation"), "piece": batch.column("piece"),
                "after": batch.column("after"), "leaves": pa.array(
                    [[_trace(s, tuple(a), state, False)[2] for state in range(4)] for s, a in pairs],
                    pa.list_(pa.int32()))})

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The state before each piece, following a conversation's pieces in order."""
        own, state = (), START
        for batch in batches:
            states = []
            for name, leaves in zip(batch.column("conversation").to_pylist(), batch.column("leaves").to_pylist()):
                own, state = (name,), state if (name,) == own else START
                states.append(state)
                state = leaves[state]
            yield pa.RecordBatch.from_pydict({"piece": batch.column("piece"), "after": batch.column("after"),
                                              "state": pa.array(states, pa.int32())})

    states = found.mapInArrow(leave, f"conversation {kind}, piece long, after array<int>, leaves array<int>"
                              ).repartition("conversation").sortWithinPartitions("conversation", "piece").mapInArrow(
        enter, "piece long, after array<int>, state int")
    order = Window.partitionBy("conversation").orderBy("piece")
    ends = parts.select("piece", F.lag(F.element_at("initial", -1)).over(order).alias("previous"),
                        F.lead("piece").over(order).isNull().alias("last"))
    return stored(ends.join(states, "piece").join(first, "piece", "left").select(
        F.col("piece").alias("in"), F.coalesce("first", F.array().cast("array<int>")).alias("first"),
        "after", "state", "previous", "last"), "stitched-pieces")


def repair_conversations(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Repair every conversation with the cheapest edits.

    Messages are taken by turn (null first), then role, then text. A message is *blank*
    without any character but ASCII white space, a *duplicate* if its role and text stood
    earlier in the conversation, and *truncated* if it doesn't end in ``.``, ``!`` or ``?``;
    the first of these faults counts. Roles count by their first letter, and a null role
    or text as one space. Keeping a message (K) is free, giving it the role user or
    assistant (R) costs 3, deleting it (D) 4, which blank ones and duplicates need, and
    inserting an empty one (I) 3. A truncated message that stays costs 3 more. Of equally
    cheap repairs the one whose edits come first in ASCII order is taken.

    Returns ``conversation``, ``piece``, ``whole``, the counts ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbours in an order that no sound conversation has),
    ``cost``, ``edits`` (letters in order) and ``messages``, the repaired ones as (role,
    text). A long conversation may lie in several rows, in order of ``piece``, whose
    numbers, lists and edits add up; ``whole`` tells that a row is all of one. Repeated rows
    are duplicates, rows without a conversation form one, and an empty table has no rows.
    """
    named, said = F.coalesce(role, F.lit(" ")), F.coalesce(text, F.lit(" "))
    end = F.right(F.rtrim(said, F.lit(SPACE)), F.lit(1))
    letter = F.instr(F.lit(INITIALS), F.left(named, F.lit(1)))
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), named.alias("role"),
        said.alias("text"), F.xxhash64(named, said).alias("hash"),
        F.when((letter > 0) & (named != ""), letter - 1).otherwise(OTHER).cast("int").alias("initial"),
        F.when(end == "", 1).when(end.isin(".", "!", "?"), 0).otherwise(2).alias("fault"))
    pieces = _pieces(rows)
    kind = rows.schema["conversation"].dataType.simpleString()
    counts = "blank", "duplicate", "truncated", "illegal", "cost"
    names = np.array(["", "system", "user", "assistant"], object)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums: dict[str, list[int]] = {c: [] for c in counts}
            edits, lists = [], []
            for at in range(len(batch)):
                whole = batch.column("in")[at].as_py() is None
                faults, initials = (_numbers(batch, n, at) for n in ("fault", "initial"))
                if whole:
                    first = _first_of_equals(_numbers(batch, "hash", at))
                    after, state, before, last = AFTER_END, START, None, True
                else:
                    first = np.zeros(len(faults), np.bool_)
                    first[_numbers(batch, "first", at)] = True
                    after, state, before, last = (batch.column(n)[at].as_py()
                                                  for n in ("after", "state", "previous", "last"))
                steps = _steps(faults, initials, first)
                done, cost, _ = _trace(steps, tuple(after), state, last)
                around = initials if before is None else np.concatenate([[before], initials])
                for name, n in zip(counts, (
                        (faults == 1).sum(), ((faults != 1) & ~first).sum(), ((faults == 2) & first).sum(),
                        (~LEGAL[around[:-1] * 4 + around[1:]]).sum(), cost)):
                    sums[name].append(int(n))
                edits.append("".join(done))
                lists.append(_repaired(done, batch.column("role")[at].values, batch.column("text")[at].values,
                                       state, initials, names))
            sizes = np.cumsum([0, *(len(x) for x in lists)])
            yield pa.RecordBatch.from_pydict({
                "conversation": batch.column("conversation"), "piece": batch.column("piece"),
                "whole": pc.is_null(batch.column("in")), **{n: pa.array(v, pa.int64()) for n, v in sums.items()},
                "edits": pa.array(edits, pa.string()),
                "messages": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.concat_arrays(lists))})

    return pieces.join(_stitched(pieces), F.col("piece") == F.col("in"), "left").mapInArrow(repair, f"""
        conversation {kind}, piece long, whole boolean, {", ".join(f"{c} long" for c in counts)}, edits string,
        messages array<struct<role: string, text: string>>""")


def _repaired(edits: list[str], roles: pa.Array, texts: pa.Array, state: int, initials: np.ndarray,
              names: np.ndarray) -> pa.Array:
    """The messages that edits leave, as an array of (role, text)."""
    places: list[int | None] = []
    given: list[str | None] = []
    for at, letters in enumerate(edits):
        for edit in letters:
            if edit == "K":
                state = int(initials[at]) + 1
                places.append(at)
                given.append(None)
            elif edit != "D":
                state = _turn(state)
                places.append(at if edit == "R" else None)
                given.append(names[state])
    taken = pa.array(places, pa.int64())
    return pa.StructArray.from_arrays(
        [pc.coalesce(pa.array(given, pa.string()), roles.take(taken).cast(pa.string())),
         pc.fill_null(texts.take(taken).cast(pa.string()), "")], ["role", "text"])
