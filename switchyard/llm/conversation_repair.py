"""Repair of damaged conversations with the fewest and cheapest edits.

A repaired conversation is empty or an optional system turn followed by pairs
of a user and an assistant turn.  Turns may be kept, given another role,
deleted or inserted; the cheapest way is a shortest path over four states (what
the last turn was), found by a backward Viterbi pass.

Long conversations are cut into chunks that are solved at the same time.  Each
chunk starts from speculative cost vectors, one per state it may end in.  Costs
that differ by a constant lead to the same edits, so once all vectors of a
chunk agree up to constants, nothing that follows can change the edits before
that place.  The chunks' cost vectors are then stitched from back to front, and
a fix-up pass reruns each chunk from its true vector until it agrees with the
speculative one up to a constant.  Tracing the costs forward gives, among the
cheapest repairs, the one whose edit letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.storage import materialise

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
CHANGE, DELETE, INSERT, TRUNCATION = 3, 4, 3, 3

# States: nothing yet, or the role of the last turn.  Which state each role leads to.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
NEXT_TURN = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NEVER = 10**6

Vector = tuple[int, int, int, int]


def levelled(costs: list[int]) -> tuple[Vector, int]:
    """``costs`` with the least one taken off, and that least one."""
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs), least


def with_inserts(costs: list[int]) -> list[int]:
    """The costs of each state if turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT_TURN[s]]) for s, c in enumerate(costs)]
    return costs


END, _ = levelled(with_inserts([0, NEVER, NEVER, 0]))
ONLY = [tuple(0 if s == t else NEVER for s in range(4)) for t in range(4)]


@lru_cache(maxsize=1 << 16)
def step(after: Vector, mark: str) -> tuple[Vector, int, tuple[tuple[str, int], ...]]:
    """One turn further back: costs before the turn, the constant taken off them and each state's
    first edit and the state it leads to.

    ``mark`` is the initial of the turn's role, in upper case if its text is
    truncated, or ``x`` if it must be deleted.
    """
    options = []
    for state in range(4):
        edits = [(DELETE + after[state], "D", state)]
        if mark != "x":
            extra = TRUNCATION if mark.isupper() else 0
            kept = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(mark.lower())
            if kept == NEXT_TURN[state] or (kept == SYSTEM and state == EMPTY):
                edits.append((extra + after[kept], "K", kept))
            edits.append((CHANGE + extra + after[NEXT_TURN[state]], "R", NEXT_TURN[state]))
        options.append(edits)
    costs = with_inserts([min(edits)[0] for edits in options])
    moves = []
    for state, edits in enumerate(options):
        edits = [*edits, (INSERT + costs[NEXT_TURN[state]], "I", NEXT_TURN[state])]
        moves.append(min((letter, target) for cost, letter, target in edits if cost == costs[state]))
    return *levelled(costs), tuple(moves)


def backward(marks: str, end: Vector, known: list[Vector] | None = None) -> tuple[list[Vector], int]:
    """Cost vectors before each of ``marks`` and at the end, and the sum of the constants taken off.

    With ``known`` vectors of an earlier pass, the pass stops where it agrees
    with them and keeps the rest; the sum then only covers the rerun part.
    """
    vectors, total = list(known or [None] * len(marks)) [:len(marks)] + [end], 0
    for i in range(len(marks) - 1, -1, -1):
        vector, least, _ = step(vectors[i + 1], marks[i])
        total += least
        if known and vectors[i] == vector:
            break
        vectors[i] = vector
    return vectors, total


def transfer(marks: str) -> list[int]:
    """The least cost from each state before ``marks`` to each state after them, 16 numbers by last state."""
    vectors, sums = list(ONLY), [0] * 4
    for mark in reversed(marks):
        for i, vector in enumerate(vectors):
            vectors[i], least, _ = step(vector, mark)
            sums[i] += least
    return [min(NEVER, cost) + total if cost < NEVER else NEVER * NEVER for vector, total in zip(vectors, sums) for cost in vector]


def trace(marks: str, vectors: list[Vector], state: int) -> Iterator[tuple[int, str, int]]:
    """The edits from ``state`` on: the turn (an insert stands before it), the letter and the new state."""
    for i, mark in enumerate(marks):
        letter = "I"
        while letter == "I":
            letter, state = step(vectors[i + 1], mark)[2][state]
            yield i, letter, state


def closing(state: int) -> list[tuple[str, int]]:
    """The inserts that end a conversation left in ``state``."""
    edits = []
    while state in (SYSTEM, USER):
        state = NEXT_TURN[state]
        edits.append(("I", state))
    return edits


CHUNK = "conv_id long, chunk long, marks string, texts array<string>, roles array<string>, faults array<string>, copies array<long>"


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, their first fault and whether their role and text came earlier."""
    turn = F.struct("turn")
    distinct = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    distinct = materialise(distinct, "distinct_turns")
    first = distinct.groupBy("conv_id", "role", "text").agg(F.min(turn).alias("first"))
    filled = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    complete = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return (distinct.join(first, ["conv_id", "role", "text"])
            .withColumn("fault", F.when(~filled, BLANK).when(F.col("first.turn").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
                                                             | (F.col("first.turn").isNull() & F.col("turn").isNotNull()), DUPLICATE)
                        .when(~complete, TRUNCATED)).drop("first"))


def chunks_of_turns(turns: DataFrame, rows: int, characters: int) -> DataFrame:
    """Each conversation in order, as chunks of at most about ``rows`` turns or ``characters`` of text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranges of rows are numbered in order, so this number orders the chunks of a conversation.
        number, held, size = TaskContext.get().partitionId() << 40, [], 0

        def chunk() -> pa.RecordBatch:
            marks = "".join("x" if r["fault"] in (BLANK, DUPLICATE) else mark_of(r["role"], r["fault"]) for r in held)
            return pa.RecordBatch.from_pylist([{
                "conv_id": held[0]["conv_id"], "chunk": number, "marks": marks,
                **{f"{name}s" if name != "copies" else name: [r[name] for r in held] for name in ("text", "role", "fault", "copies")}}],
                pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("marks", pa.string()), ("texts", pa.list_(pa.string())),
                           ("roles", pa.list_(pa.string())), ("faults", pa.list_(pa.string())), ("copies", pa.list_(pa.int64()))]))

        for batch in batches:
            for row in batch.to_pylist():
                copies = row["copies"]
                # Further copies of a turn are duplicates of the first one.
                parts = [row] if row["fault"] in (BLANK, DUPLICATE) or copies == 1 else [
                    row | {"copies": 1}, row | {"copies": copies - 1, "fault": DUPLICATE}]
                if held and (held[0]["conv_id"] != row["conv_id"] or len(held) >= rows or size >= characters):
                    yield chunk()
                    number, held, size = number + 1, [], 0
                held += parts
                size += len(row["text"])
        if held:
            yield chunk()

    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    return (turns.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", "role", "text", "fault", "copies").mapInArrow(cut, CHUNK))


def mark_of(role: str, fault: str | None) -> str:
    """The letter of a turn that may stay; ``o`` stands for a role without a place in a conversation."""
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == TRUNCATED else letter


def in_order(df: DataFrame, descending: bool = False) -> DataFrame:
    """All chunks of a conversation in one task, one after the other."""
    chunk = F.desc("chunk") if descending else F.asc("chunk")
    return df.repartition("conv_id").sortWithinPartitions("conv_id", chunk)


def stitched_ends(chunks: DataFrame) -> DataFrame:
    """``(conv_id, chunk, end)``: the true cost vector after each chunk, given ``transfer`` for each."""
    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, vector = None, END
        for batch in batches:
            ends = []
            for conversation, costs in zip(batch["conv_id"].to_pylist(), batch["transfer"].to_pylist()):
                if conversation != current:
                    current, vector = conversation, END
                ends.append(list(vector))
                vector, _ = levelled([min(costs[4 * t + s] + vector[t] for t in range(4)) for s in range(4)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], pa.array(ends, pa.list_(pa.int32()))], ["conv_id", "chunk", "end"])

    return in_order(chunks, descending=True).mapInArrow(stitch, "conv_id long, chunk long, end array<int>")


def stitched_starts(chunks: DataFrame) -> DataFrame:
    """``(conv_id, chunk, start, end, last)``: the state in which each chunk begins, given ``arrives``, where each start leads."""
    def stitch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, EMPTY
        for batch in batches:
            starts = []
            for conversation, arrives in zip(batch["conv_id"].to_pylist(), batch["arrives"].to_pylist()):
                if conversation != current:
                    current, state = conversation, EMPTY
                starts.append(state)
                state = arrives[state]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], pa.array(starts, pa.int32()), batch["end"]],
                                             ["conv_id", "chunk", "start", "end"])

    return in_order(chunks).mapInArrow(stitch, "conv_id long, chunk long, start int, end array<int>")


def solved_chunks(chunks: DataFrame) -> DataFrame:
    """``(conv_id, chunk, start, end)`` for the chunks of conversations that have several."""
    def speculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch["marks"].to_pylist()
            vectors = [[c for v in backward(m, END)[0] for c in v] for m in marks]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(transfer, marks), pa.list_(pa.int64())), pa.array(vectors, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "transfer", "vectors"])

    def fix_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrives = []
            for marks, flat, end in zip(*(batch[name].to_pylist() for name in ("marks", "vectors", "end"))):
                known = [tuple(flat[i:i + 4]) for i in range(0, len(flat), 4)]
                vectors, _ = backward(marks, tuple(end), known)
                arrives.append([[state, *(new for _, _, new in trace(marks, vectors, state))][-1] for state in range(4)])
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], batch["end"], pa.array(arrives, pa.list_(pa.int32()))],
                                             ["conv_id", "chunk", "end", "arrives"])

    long = chunks.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("conv_id")
    parts = chunks.select("conv_id", "chunk", "marks").join(long, "conv_id", "left_semi")
    parts = materialise(parts.mapInArrow(speculate, "conv_id long, chunk long, marks string, transfer array<long>, vectors array<int>"),
                        "speculative_chunks")
    ends = stitched_ends(parts.select("conv_id", "chunk", "transfer"))
    fixed = (parts.select("conv_id", "chunk", "marks", "vectors").join(ends, ["conv_id", "chunk"])
             .mapInArrow(fix_up, "conv_id long, chunk long, end array<int>, arrives array<int>"))
    return stitched_starts(fixed)


def repair_edits(turns: DataFrame, rows: int = 4096, characters: int = 1 << 22) -> DataFrame:
    """Every edit of the cheapest repair, in order of ``conv_id, chunk, place``.

    ``turns`` holds ``conv_id`` (long), ``turn``, ``role`` and ``text``; other
    columns are ignored, a null role or text counts as empty.  Turns are taken
    in order of ``turn`` (nulls first, equal ones by role and text).  A turn is
    ``blank`` without text, ``duplicate`` if its role and text came earlier,
    and ``truncated`` if it does not end a sentence.  Blank and duplicate turns
    are deleted; a truncated one costs extra if it stays.

    Columns: ``edit`` is K(eep), R (new role), D(elete) or I(nsert); ``copies``
    how many equal turns one row stands for; ``old_role`` and ``fault`` describe
    the turn; ``role`` and ``text`` the repaired turn, null if deleted.  An
    empty table gives no rows.
    """
    known = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chunks = materialise(chunks_of_turns(marked_turns(known), rows, characters), "conversation_chunks")
    last = chunks.groupBy("conv_id").agg(F.max("chunk").alias("last"))
    columns = "conv_id long, chunk long, place long, edit string, copies long, old_role string, fault string, role string, text string"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                chunk = batch.slice(index, 1).to_pylist()[0]
                marks, out = chunk["marks"], []
                add = lambda *values: out.append((chunk["conv_id"], chunk["chunk"], len(out), *values))
                vectors, _ = backward(marks, tuple(chunk["end"] or END))
                state = chunk["start"] or EMPTY
                for i, letter, state in trace(marks, vectors, state):
                    role, text, fault, copies = (chunk[name][i] for name in ("roles", "texts", "faults", "copies"))
                    if letter == "I":
                        add("I", 1, None, None, ROLES[state], "")
                    elif letter == "D":
                        add("D", copies, role, fault, None, None)
                    else:
                        add(letter, copies, role, fault, role if letter == "K" else ROLES[state], text)
                if chunk["chunk"] == chunk["last"]:
                    for letter, state in closing(state):
                        add(letter, 1, None, None, ROLES[state], "")
                names = [c.split()[0] for c in columns.split(", ")]
                kinds = [pa.int64()] * 3 + [pa.string(), pa.int64()] + [pa.string()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return (chunks.join(solved_chunks(chunks), ["conv_id", "chunk"], "left").join(last, "conv_id")
            .select("conv_id", "chunk", "marks", "texts", "roles", "faults", "copies", "start", "end", "last").mapInArrow(edit, columns))


LEGAL = {"su", "ua", "au"}


def repair_summary(edits: DataFrame) -> DataFrame:
    """``(conv_id, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)`` for each conversation.

    ``illegal`` counts neighbouring turns whose roles may not follow each other
    before the repair, ``audit`` holds the letters of all edits, and the digest
    is that of the repaired ``role:text`` lines.  Edits stream through in order,
    so the task of a very long conversation never holds its text.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
        kinds = [pa.int64()] * 6 + [pa.string()] * 2
        price = {"K": 0, "R": CHANGE, "D": DELETE, "I": INSERT}
        current, done = None, []

        def finish() -> None:
            if current is not None:
                done.append((current, *(faults[f] for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, "".join(audit), digest.hexdigest()))

        for batch in batches:
            for row in batch.to_pylist():
                if row["conv_id"] != current:
                    finish()
                    current, faults, illegal, cost, audit = row["conv_id"], {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, []
                    digest, lines, before = hashlib.sha256(), 0, None
                letter, copies = row["edit"], row["copies"]
                audit.append(letter * copies)
                cost += price[letter] * copies + (TRUNCATION if row["fault"] == TRUNCATED and letter != "D" else 0)
                if row["fault"]:
                    faults[row["fault"]] += copies
                if letter != "I":
                    initial = row["old_role"][:1]
                    illegal += (before is not None and before + initial not in LEGAL) + copies - 1
                    before = initial
                if letter != "D":
                    digest.update(f"{chr(10) if lines else ''}{row['role']}:{row['text']}".encode())
                    lines += 1
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
                done.clear()
        finish()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place")
            .mapInArrow(summarise, "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                   "audit string, repaired_sha256 string"))


def turn_gaps(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps)``: how many turn numbers are missing between the first and the last, 0 without any number."""
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return turns.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct ``conv_id`` of ``conversations``: see ``turn_gaps`` and ``repair_summary``.

    A conversation without turns needs no edits: zeros, an empty audit and the
    digest of nothing.
    """
    found = turn_gaps(turns).join(repair_summary(repair_edits(turns)), "conv_id")
    nothing = {name: 0 for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")}
    return (conversations.select("conv_id").distinct().join(found, "conv_id", "left")
            .fillna(nothing | {"audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()}))
