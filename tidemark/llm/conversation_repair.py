"""Repair of conversations whose turns are missing, blank, repeated, cut short or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Each conversation gets the cheapest edits that
make it sound, one letter per edit in order:

====== =========================================================== ====
letter edit                                                        cost
====== =========================================================== ====
``D``  delete a turn; the only edit for blank and repeated turns   4
``I``  insert an empty user or assistant turn before the next one  3
``K``  keep a turn                                                 0
``R``  give a turn the role user or assistant                      3
====== =========================================================== ====

A truncated turn that stays costs 3 more.  Among equally cheap repairs the one
whose letters come first in ASCII order wins.  It is found by iterative-
deepening A*: depth-first search in letter order within a cost bound that grows
until a path fits.  A table keeps for every failed state a lower bound of what
it still costs, so no state is searched twice with as little left to spend.  Long
conversations are searched from their last stretch to their first, so the work
grows with the number of turns.

Turns are ordered by ``turn``, nulls first, then by role and text.  Null roles
and texts count as empty.  Repeated rows are repeated turns; a null ``conv_id``
is a conversation of its own.  An empty table gives no rows.  Other columns of
the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, RELABEL, TRUNCATED = 4, 3, 3, 3
#: Turns that one search looks ahead before it meets states whose cost is known.
STRETCH = 16

#: What the turns so far end with, and what may follow: the initials ``s``, ``u``, ``a``.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEXT = (USER, USER, ASSISTANT, USER)
_ENDS = (START, ASSISTANT)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_LOST = 1 << 40


class Repair:
    """Cheapest edits for ``codes``: a turn's role initial, upper-case if truncated, or ``x`` if it must go."""

    def __init__(self, codes: str):
        self.codes = codes
        #: A lower bound of the cost from (turn, state) to the end, at ``4 * turn + state``.
        self.bound = [0] * (4 * len(codes)) + [0, 2 * INSERT, INSERT, 0]
        self.known = len(codes)
        for turn in range(max(0, len(codes) - 1) // STRETCH * STRETCH, -1, -STRETCH):
            self._settle(turn)
        self.cost = self.bound[START]

    def _settle(self, first: int) -> None:
        """Find the exact costs from turn ``first``, given those from turn ``known``."""
        least = min(self.bound[4 * self.known : 4 * self.known + 4])
        for turn in range(self.known - 1, first - 1, -1):
            code = self.codes[turn]
            least += DELETE if code == "x" else TRUNCATED if code.isupper() else 0
            self.bound[4 * turn : 4 * turn + 4] = [least] * 4
        for state in range(4) if first else (START,):
            while self._search(first, state, self.bound[4 * first + state]) is None:
                pass
        self.known = first

    def _moves(self, turn: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits in letter order: letter, cost, next turn, next state."""
        code = self.codes[turn]
        yield "D", DELETE, turn + 1, state
        yield "I", INSERT, turn, _NEXT[state]
        if code != "x":
            extra = TRUNCATED if code.isupper() else 0
            kept = _KEEP.get((state, code.lower()))
            if kept is not None:
                yield "K", extra, turn + 1, kept
            yield "R", RELABEL + extra, turn + 1, _NEXT[state]

    def _search(self, turn: int, state: int, budget: int) -> tuple[str, int, int, int] | None:
        """The first path within ``budget`` to a turn of known cost: letters, turn, state, budget left.

        On failure the state's bound rises above ``budget``.
        """
        place = 4 * turn + state
        if budget < self.bound[place]:
            return None
        if turn == self.known:
            return "", turn, state, budget
        least = _LOST
        for letter, cost, after, then in self._moves(turn, state):
            left = budget - cost
            if left >= self.bound[4 * after + then]:
                found = self._search(after, then, left)
                if found:
                    return letter + found[0], *found[1:]
            least = min(least, cost + self.bound[4 * after + then])
        self.bound[place] = max(self.bound[place], least)
        return None

    def letters(self) -> str:
        """The edits, stretch by stretch; costs at the start of a stretch are exact, so no choice is taken back."""
        parts, turn, state, budget = [], 0, START, self.cost
        while turn < len(self.codes):
            self.known = min(len(self.codes), (turn // STRETCH + 1) * STRETCH)
            part, turn, state, budget = self._search(turn, state, budget)
            parts.append(part)
        return "".join(parts) + "I" * (budget // INSERT)


def repair_codes(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; see :class:`Repair` for ``codes``."""
    found = Repair(codes)
    return found.cost, found.letters()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
#: Fault counts, cost and letters of a conversation's repair.
REPAIR = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_SPACES = " \t\n\x0b\x0c\r"


def _clean(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), text("role"), text("text"))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Every turn's place, role initial and first fault, and how it follows the turn before."""
    within = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    repeated = F.row_number().over(equal) > 1
    fault = F.when(last == "", "blank").when(repeated, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    return turns.select(
        "conv_id",
        "turn",
        initial.alias("initial"),
        fault.alias("fault"),
        F.row_number().over(within).alias("place"),
        F.concat(F.lag(initial).over(within), initial).alias("pair"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(within))).alias("new_turn"),
    )


def _summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation: fault counts, and a code per turn in order (see :class:`Repair`)."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "x").otherwise(initial)
    count = lambda condition: F.count(F.when(condition, 1))
    span = F.max("turn") - F.min("turn") + 1
    return _with_faults(turns).groupBy("conv_id").agg(
        F.coalesce(span - count(F.col("new_turn") & F.col("turn").isNotNull()), F.lit(0)).alias("gaps"),
        *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))["code"], "").alias("codes"),
    )


def _find_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        repairs = [repair_codes(codes) for codes in batch["codes"].to_pylist()]
        found = [pa.array([cost for cost, _ in repairs], pa.int64()), pa.array([letters for _, letters in repairs], pa.string())]
        yield pa.record_batch([*batch.columns[:-1], *found], [*batch.schema.names[:-1], "cost", "audit"])


class _Digest:
    """SHA-256 of a repaired conversation, fed turn by turn."""

    def __init__(self, letters: str):
        self.letters, self.at, self.state = letters, 0, START
        self.digest, self.empty = hashlib.sha256(), True

    def _add(self, role: str, text: str) -> None:
        self.digest.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
        self.empty = False

    def _insert(self) -> None:
        while self.letters[self.at : self.at + 1] == "I":
            self.state = _NEXT[self.state]
            self._add(_ROLE[self.state], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self._insert()
        letter = self.letters[self.at]
        self.at += 1
        if letter == "K":
            self.state = _KEEP[self.state, role[0]]
            self._add(role, text)
        elif letter == "R":
            self.state = _NEXT[self.state]
            self._add(_ROLE[self.state], text)

    def finish(self) -> str:
        self._insert()
        return self.digest.hexdigest()


def _hash_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation arrives as its repair, then its turns in order; texts are hashed as they pass."""
    found, digest = None, None
    for batch in batches:
        done = []
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            *repair, role, text = row
            if role is not None:
                digest.turn(role, text)
                continue
            if digest:
                done.append((*found, digest.finish()))
            found, digest = repair, _Digest(repair[-1])
        yield _records(done, batch.schema)
    if digest:
        yield _records([(*found, digest.finish())], batch.schema)


def _records(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """``rows`` typed like the columns of ``schema`` before role and text, with the digest last."""
    schema = pa.schema([*list(schema)[:-2], pa.field("repaired_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts turns
    whose role may not follow the one before.  ``audit`` has the edits' letters and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.  With
    ``conversations`` (conv_id), the result has exactly those: the ones without
    turns have nothing to repair.

    A conversation's result holds one letter per edit, so one row carries a code
    for each of its turns; their texts only pass by and are never held together.
    """
    turns = _clean(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    repairs = _summaries(turns).mapInArrow(_find_repairs, f"conv_id {id_type}, {REPAIR}")
    rows = repairs.unionByName(turns, allowMissingColumns=True)
    order = ("conv_id", F.col("role").isNotNull(), F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions(*order).drop("turn")
    found = rows.mapInArrow(_hash_repaired, f"conv_id {id_type}, {REPAIR}, repaired_sha256 string")
    if conversations is None:
        return found
    listed = conversations.select(F.col("conv_id").alias("listed")).distinct()
    found = listed.join(found, F.col("listed").eqNullSafe(F.col("conv_id")), "left")
    nothing = {name: F.lit(0).cast("bigint") for name in (*COUNTS, "cost")} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return found.select(F.col("listed").alias("conv_id"), *(F.coalesce(name, default).alias(name) for name, default in nothing.items()))
