"""Repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A whole conversation is an optional system turn, then user and assistant taking turns, with the
assistant last; an empty one is whole too. The cheapest edits are found with these costs: keep 0, give
a turn the role that is due 3, delete 4, insert an empty turn of the role that is due 3. Blank and
repeated turns must be deleted; a turn that was cut off costs 3 more unless it is deleted. Among
the cheapest repairs the one whose edit letters (D, I, K, R) come first in the alphabet is taken.

The costs of finishing a conversation from each of four states form a vector, and only few vectors
remain once their least cost is taken off. So tables hold, for every such vector and every block
of turns of a fixed length, the vector before the block and what it adds. Conversations are swept
from their end by looking up whole blocks; then the edits are traced from the start, expanding
one block at a time from the vector behind it.

Turns are put in order once, over all conversations. A long conversation lies in several segments of
bounded size. Each segment's effect on every vector, and then on every state, is a small table;
combining these gives each segment the vector behind it and the state before it, so all segments
are traced at the same time.

Defined cases: turns without a conv_id are left out; a NULL role or text is one space; turns are ordered by number, NULL first, then by role
and text; repeated rows are repeated turns; roles other than system, user and assistant (by first
letter) cannot be kept; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenworks.llm.texts import slices
from sirenworks.session import stage

WHITE = " \t\n\x0b\x0c\r"
# A turn's code: four times its role plus its fault.
ROLES = "sua"
OTHER_ROLE = 3
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# States of a conversation so far: nothing, system, user or assistant spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
LETTERS = "DIKR"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

BLOCK = 4
# Bits of a turn's place that count within a segment: a segment has at most 65,536 turns.
SEGMENT_BITS = 16


def kept_state(state: int, code: int) -> int | None:
    """The state after a turn is kept with its role, or None where that role is not due."""
    role = code // 4
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < OTHER_ROLE and DUE[state] == role + 1 else None


def edits_of(state: int, code: int, behind: tuple[int, ...]) -> dict[str, tuple[int, int]]:
    """For each edit of a turn but insertion: the cost to the end and the state after it."""
    options = {"D": (DELETE + behind[state], state)}
    fault = code % 4
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF * fault
        options["R"] = (REROLE + extra + behind[DUE[state]], DUE[state])
        kept = kept_state(state, code)
        if kept is not None:
            options["K"] = (extra + behind[kept], kept)
    return options


def with_insertions(costs: list[int]) -> tuple[int, ...]:
    """The costs from each state when empty turns may be inserted first."""
    for _ in DUE:
        costs = [min(c, INSERT + costs[DUE[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


END = with_insertions([0, 99, 99, 0])


def before_turn(behind: tuple[int, ...], code: int) -> tuple[int, ...]:
    """The cost vector in front of a turn, given the one behind it."""
    return with_insertions([min(cost for cost, _ in edits_of(s, code, behind).values()) for s in range(len(DUE))])


class Tables:
    """All cost vectors that can occur, less their minimum, and what turns and blocks of turns do to them."""

    def __init__(self) -> None:
        self.vectors, self.number = [END], {END: 0}
        steps = []
        for vector in self.vectors:  # grows while it is read
            row = []
            for code in range(16):
                found = before_turn(vector, code)
                least = min(found)
                rest = tuple(c - least for c in found)
                if rest not in self.number:
                    self.number[rest] = len(self.vectors)
                    self.vectors.append(rest)
                row.append((self.number[rest], least))
            steps.append(row)
        self.turn = np.array(steps)[:, :, 0]
        blocks = np.array(list(itertools.product(range(16), repeat=BLOCK)))
        self.block = np.repeat(np.arange(len(self.vectors))[:, None], len(blocks), axis=1)
        for code in blocks.T[::-1]:
            self.block = self.turn[self.block, code]

    def behind_blocks(self, codes: np.ndarray, last: np.ndarray | int) -> list:
        """The vector behind each block of turns, first block first, and before them all in front.

        The first block has what is left over when the others are full.
        """
        odd = len(codes) % BLOCK
        numbers = codes[odd:].reshape(-1, BLOCK).astype(np.int64) @ (16 ** np.arange(BLOCK)[::-1])
        found = [last]
        for number in numbers[::-1].tolist():
            found.append(self.block[found[-1], number])
        if odd:
            at = found[-1]
            for code in codes[:odd][::-1].tolist():
                at = self.turn[at, code]
            found.append(at)
        return found[::-1]


@functools.cache
def tables() -> Tables:
    return Tables()


@functools.lru_cache(maxsize=100_000)
def trace(codes: bytes, last: int, state: int, is_end: bool) -> tuple[str, tuple[int, ...], int, int]:
    """The cheapest edits of a segment, first in the alphabet: letters, states after them, cost, last state.

    ``last`` is the vector behind the segment, ``state`` the one before it. Turns missing at the end
    of a conversation are inserted by its last segment.
    """
    known, turns = tables(), np.frombuffer(codes, dtype=np.uint8)
    behind = known.behind_blocks(turns, last)
    odd = len(turns) % BLOCK
    cuts = [0, *range(odd or BLOCK, len(turns) + 1, BLOCK)] if len(turns) else [0]
    letters, states, cost = [], [], 0

    def take(letter: str, after: int, price: int) -> None:
        nonlocal state, cost
        letters.append(letter)
        states.append(after)
        state, cost = after, cost + price

    for i, (a, b) in enumerate(itertools.pairwise(cuts)):
        inner = [known.vectors[behind[i + 1]]]
        for code in turns[a:b][::-1].tolist():
            inner.append(before_turn(inner[-1], code))
        for code, here, after in zip(turns[a:b].tolist(), inner[:0:-1], inner[-2::-1], strict=True):
            while True:
                options = edits_of(state, code, after)
                options["I"] = (INSERT + here[DUE[state]], DUE[state])
                letter = next(x for x in LETTERS if x in options and options[x][0] == here[state])
                total, to = options[letter]
                take(letter, to, total - (here if letter == "I" else after)[to])
                if letter != "I":
                    break
    while is_end and END[state]:
        take("I", DUE[state], INSERT)
    return "".join(letters), tuple(states), cost, state


def is_fault_free_pair(before: int, after: int) -> bool:
    return (before, after) in {(0, 1), (1, 2), (2, 1)}


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, at): all turns in order, numbered so that ``at`` rises along it."""
    space = F.lit(" ")
    rows = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), space).alias("role"),
        F.coalesce(F.col("text").cast("string"), space).alias("text"),
    )
    # The first letters of a text are enough to part ranges.
    order = ["conv_id", "turn", "role", F.substring("text", 1, 16)]
    ranged = rows.where("conv_id IS NOT NULL").repartitionByRange(*order).sortWithinPartitions("conv_id", "turn", "role", "text")
    return stage(ranged.withColumn("at", F.monotonically_increasing_id()))


def turn_codes(ordered: DataFrame) -> DataFrame:
    """(conv_id, at, code): each turn's role and first fault."""
    said = F.rtrim("text", F.lit(WHITE))
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == r, i) for i, r in enumerate(ROLES)], F.lit(OTHER_ROLE))
    keys = ["conv_id", "_same", "_same_too"]
    rows = ordered.select(
        "conv_id", "at", role.alias("role"), (said == "").alias("blank"), (~F.right(said, F.lit(1)).isin(*".!?")).alias("cut"),
        F.xxhash64("role", "text").alias("_same"), F.hash("text", "role").alias("_same_too"),
    )
    firsts = rows.groupBy(*keys).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = (
        F.when(F.col("blank"), BLANK)
        .when(F.coalesce(F.col("at") > F.col("first"), F.lit(False)), DUPLICATE)
        .when(F.col("cut"), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.join(firsts, keys, "left").select("conv_id", "at", (F.col("role") * 4 + fault).cast("tinyint").alias("code"))


def segments(codes: DataFrame) -> DataFrame:
    """(conv_id, segment, first_at, codes): runs of turns that follow each other in one conversation."""
    held = F.array_sort(F.collect_list(F.struct("at", "code")))
    grouped = codes.groupBy("conv_id", F.shiftright("at", SEGMENT_BITS).alias("segment")).agg(held.alias("held"))
    return stage(grouped.select("conv_id", "segment", F.col("held")[0]["at"].alias("first_at"), F.col("held.code").alias("codes")))


def _each_segment(batches: Iterator[pa.RecordBatch], codes_at: int) -> Iterator[tuple]:
    for batch in slices(batches):
        columns = [c.to_pylist() for i, c in enumerate(batch.columns) if i != codes_at]
        held = batch.column(codes_at)
        ends = np.cumsum(held.value_lengths().to_numpy(zero_copy_only=False))
        flat = held.flatten().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
        yield [*zip(*columns, [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)], strict=True)]


def seams(found: DataFrame) -> DataFrame:
    """(conv_id, segment, behind, state, before, is_end) for conversations of several segments.

    ``behind`` is the cost vector behind a segment, ``state`` the state and ``before`` the role of
    the turn before it. Only small tables, one for each segment, are gathered by conversation.
    """
    key = found.schema["conv_id"].dataType.simpleString()
    several = found.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("conv_id")
    parts = found.join(several, "conv_id", "left_semi")

    def effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tables()
        everything = np.arange(len(known.vectors))
        for rows in _each_segment(batches, 1):
            made = [(s, known.behind_blocks(np.frombuffer(c, np.uint8), everything)[0].tolist(), c[-1] // 4) for s, c in rows]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made, strict=True)], ["segment", "effect", "last_role"])

    def from_behind(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("segment")
        behind = [0]
        for effect in rows["effect"].tolist()[:0:-1]:
            behind.append(int(effect[behind[-1]]))
        before = [-1, *rows["last_role"].tolist()[:-1]]
        return rows[["conv_id", "segment"]].assign(behind=behind[::-1], before=before, is_end=[False] * (len(rows) - 1) + [True])

    def to_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_segment(batches, 2):
            made = [(s, [trace(c, b, state, False)[3] for state in range(len(DUE))]) for s, b, c in rows]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*made, strict=True)], ["segment", "to_state"])

    def from_start(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("segment")
        states = [START]
        for to_state in rows["to_state"].tolist()[:-1]:
            states.append(int(to_state[states[-1]]))
        return rows[["conv_id", "segment", "behind", "before", "is_end"]].assign(state=states)

    # Conversations share segment numbers, so a segment is known by its first turn.
    ids = parts.select("conv_id", "segment", "first_at")
    effect = parts.select("first_at", "codes").mapInArrow(effects, "segment bigint, effect array<bigint>, last_role bigint")
    swept = stage(
        ids.join(effect.withColumnRenamed("segment", "first_at"), "first_at")
        .groupBy("conv_id")
        .applyInPandas(from_behind, f"conv_id {key}, segment bigint, behind bigint, before bigint, is_end boolean")
    )
    known = parts.join(swept, ["conv_id", "segment"])
    states = known.select("first_at", "behind", "codes").mapInArrow(to_states, "segment bigint, to_state array<bigint>")
    return (
        known.drop("codes")
        .join(states.withColumnRenamed("segment", "first_at"), "first_at")
        .groupBy("conv_id")
        .applyInPandas(from_start, f"conv_id {key}, segment bigint, behind bigint, before bigint, is_end boolean, state bigint")
    )


KEPT = "array<struct<at: bigint, place: int, role: string, inserted: boolean>>"
REPAIR = (
    "first_at bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
    f"kept {KEPT}"
)
REPAIR_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("first_at", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("kept", pa.list_(pa.struct([("at", pa.int64()), ("place", pa.int32()), ("role", pa.string()), ("inserted", pa.bool_())]))),
    ]
)


def repair(first_at: int, behind: int, state: int, before: int, is_end: bool, codes: bytes) -> dict:
    """One segment's faults, edits and the turns that it keeps or gets."""
    letters, states, cost, _ = trace(codes, behind, state, is_end)
    roles = [before] * (before >= 0) + [c // 4 for c in codes]
    faults = [c % 4 for c in codes]
    kept, at = [], first_at
    for place, (letter, after) in enumerate(zip(letters, states, strict=True)):
        if letter != "D":
            role = None if letter == "K" else NAMES[after]
            kept.append({"at": at, "place": place, "role": role, "inserted": letter == "I"})
        at += letter != "I"
    return {
        "first_at": first_at, "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED), "cost": cost, "audit": letters, "kept": kept,
        "illegal": sum(not is_fault_free_pair(*pair) for pair in itertools.pairwise(roles)),
    }


def plan_repairs(ordered: DataFrame) -> DataFrame:
    """Each segment's faults, edits and remaining turns, with its conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _each_segment(batches, 5):
            yield pa.RecordBatch.from_pylist([repair(*row) for row in rows], schema=REPAIR_SCHEMA)

    found = segments(turn_codes(ordered))

    def default(name: str, value: object) -> Column:
        return F.coalesce(name, F.lit(value)).alias(name)

    placed = found.join(stage(seams(found)), ["conv_id", "segment"], "left")
    made = placed.select(
        "first_at", default("behind", 0), default("state", START), default("before", -1), default("is_end", True), "codes"
    ).mapInArrow(run, REPAIR)
    return stage(found.select("conv_id", "first_at").join(made, "first_at"))


def conversation_faults(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, and the cost and letters of its repair."""
    # Distinct turns are counted in two steps, so that a long conversation is spread.
    numbers = ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("bigint").alias("gaps")
    )
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    letters = F.array_sort(F.collect_list(F.struct("first_at", "audit")))
    totals = repairs.groupBy("conv_id").agg(*sums, F.array_join(letters["audit"], "").alias("audit"))
    return numbers.join(totals, "conv_id")


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, at, place, role, text): the turns of the repaired conversations, in order of at and place."""
    kept = repairs.select("conv_id", F.inline("kept")).withColumnRenamed("role", "new_role")
    texts = ordered.select("at", "role", "text")
    own = kept.where("NOT inserted").join(texts, "at")
    added = kept.where("inserted").withColumn("role", F.col("new_role")).withColumn("text", F.lit(""))
    columns = ["conv_id", "at", "place", F.coalesce("new_role", "role").alias("role"), "text"]
    return own.select(columns).unionByName(added.select(columns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, read one after another and never held together."""
    key = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in slices(batches):
            done, kind = [], batch.schema.field(0).type
            for conversation, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is not None and conversation == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conversation, hashlib.sha256()
                digest.update(line.encode())
            if done:
                yield _digests(done, kind)
        if digest is not None:
            yield _digests([(current, digest.hexdigest())], kind)

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(run, f"conv_id {key}, sha256 string")


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "sha256"])
