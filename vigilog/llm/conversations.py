"""Repairing the turn structure of conversations at the least cost.

A conversation fit for training is empty, or an optional system turn followed by
pairs of a user turn and an assistant turn.  Turns may be kept, given another
role, deleted or inserted; the cheapest edits follow from a small dynamic program
with four states: nothing yet, after a system, a user and an assistant turn.

Spark deals the turns by conversation and sorts them, and each task walks its
sorted rows in Arrow batches.  What is carried from row to row, also across
batches, is one cost and one running hash for each state.  The choices made at each
row take four bytes; those of a very long conversation move to a file of the task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a keep, a new role, a deletion and an insertion cost, by the letter that stands for it.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
#: Added for a turn that breaks off and is not deleted.
TRUNCATED_COST = 1
#: Bytes of choices that a task holds in memory for one conversation.
IN_MEMORY = 16 << 20
WHITE_SPACE = "\t\n\x0b\f\r "

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that an inserted turn or a turn with a new role has in each state, and the state after it.
DUE = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
        (ASSISTANT, "u"): USER}
#: Insertions that lead from each state to a complete conversation.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

EDITS = "KRD"
NO_CHOICE = 255


@cache
def moves(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Old state, new state, cost and letters of all ways to treat a turn: insertions, then one edit."""
    found = []
    for old in DUE:
        state = old
        for inserted in range(3):
            paid, letters = inserted * COSTS["I"], "I" * inserted
            found.append((old, state, paid + COSTS["D"], letters + "D"))
            if fault not in ("blank", "duplicate"):
                stays = paid + TRUNCATED_COST * (fault == "truncated")
                found.append((old, DUE[state][1], stays + COSTS["R"], letters + "R"))
                if (state, initial) in KEPT:
                    found.append((old, KEPT[state, initial], stays + COSTS["K"], letters + "K"))
            state = DUE[state][1]
    return found


class Repair:
    """The cheapest edits of one conversation, found while its turns pass by.

    Of equally cheap edits those whose letters come first in ASCII order win.  For that, the letters
    of the states are ranked: each string ends with the same turn's edit and none is the start of
    another, so what follows them never changes their order.
    """

    def __init__(self) -> None:
        self.states = {START: (0, 0, sha256())}  # cost, rank among the states' letters, hash of the turns
        self.choices = SpooledTemporaryFile(IN_MEMORY, dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)
        self.rows = 0

    @staticmethod
    def _written(running, state: int, letters: str, role: str, text: str):
        """The running hash after the turns that ``letters`` add, and the state after them."""
        running = running.copy()
        for letter in letters:
            if letter == "D":
                continue
            line = f"{role}:{text}" if letter == "K" else f"{DUE[state][0]}:{text if letter == 'R' else ''}"
            running.update((line if state == START else "\n" + line).encode())
            state = KEPT[state, role[:1]] if letter == "K" else DUE[state][1]
        return running

    def add(self, role: str, text: str, fault: str) -> None:
        best: dict[int, tuple[int, int, str, int]] = {}
        for old, new, price, letters in moves(role[:1], fault):
            if old in self.states:
                cost, rank, _ = self.states[old]
                found = cost + price, rank, letters, old
                if new not in best or found < best[new]:
                    best[new] = found
        ranks = {state: k for k, state in enumerate(sorted(best, key=lambda x: best[x][1:3]))}
        packed = bytearray([NO_CHOICE] * len(DUE))
        states = {}
        for new, (cost, _, letters, old) in best.items():
            packed[new] = old | (len(letters) - 1) << 2 | EDITS.index(letters[-1]) << 4
            states[new] = cost, ranks[new], self._written(self.states[old][2], old, letters, role, text)
        self.choices.write(packed)
        self.states = states
        self.rows += 1

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of the edits in order, and the hash of the repaired conversation."""
        cost, _, last, state = min((cost + MISSING[state] * COSTS["I"], rank, "I" * MISSING[state], state)
                                   for state, (cost, rank, _) in self.states.items())
        digest = self._written(self.states[state][2], state, last, "", "").hexdigest()
        parts = [last]
        width, block = len(DUE), 1 << 16
        for begin in range((self.rows - 1) // block * block, -1, -block):
            self.choices.seek(begin * width)
            packed = self.choices.read(min(block, self.rows - begin) * width)
            for at in range(len(packed) - width, -1, -width):
                choice = packed[at + state]
                parts.append("I" * (choice >> 2 & 3) + EDITS[choice >> 4])
                state = choice & 3
        self.choices.close()
        return cost, "".join(reversed(parts)), digest


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns dealt by conversation and sorted, with the first fault of each; nulls are one space."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.col("turn").isNotNull().alias("numbered"),
        F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    rows = rows.repartition("conversation")
    same = Window.partitionBy("conversation", "role", "text").orderBy("numbered", "turn")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate") \
        .when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault).sortWithinPartitions(
        "conversation", "numbered", "turn", "role", "text", "copy")


def _named(found: DataFrame, turns: DataFrame) -> DataFrame:
    """``found`` with ``conv_id`` as in ``turns`` instead of ``conversation``."""
    kind = turns.schema["conv_id"].dataType
    name = F.when(F.col("conversation") != "", F.expr("substring(conversation, 2)").cast(kind))
    return found.select(name.alias("conv_id"), *[x for x in found.columns if x != "conversation"])


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn`` (nulls first; ties by role and text).  A turn's first fault
    counts: ``blank`` (nothing but white space), ``duplicate`` (role and text occurred earlier) or
    ``truncated`` (does not end with a full stop, exclamation or question mark).  Blank and duplicate
    turns are deleted.  ``illegal`` counts neighbours that may not follow each other, ``gaps`` the turn
    numbers that are missing.  ``audit`` has one letter for each edit in order: K keep, R new role,
    D delete, I insert an empty turn.  ``repaired_sha256`` is the hash of the repaired turns as lines
    ``role:text``; :func:`repaired` returns these turns themselves.

    Null roles and texts count as one space, turns without a ``conv_id`` as one conversation.  Other
    columns are ignored, and an empty table gives no rows.
    """
    names = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = repair = None

        def finished() -> tuple:
            gaps = last - first + 1 - distinct if distinct else 0
            cost, audit, digest = repair.finish()
            return (current, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal,
                    cost, audit, digest)

        for batch in batches:
            done = []
            for conversation, turn, numbered, role, text, fault in batch.itertuples(index=False, name=None):
                if conversation != current:
                    if repair:
                        done.append(finished())
                    current, repair, before = conversation, Repair(), None
                    counts = dict.fromkeys(["blank", "duplicate", "truncated", ""], 0)
                    illegal = distinct = first = last = 0
                if numbered and (not distinct or turn != last):
                    first, last, distinct = first if distinct else turn, turn, distinct + 1
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                counts[fault] += 1
                repair.add(role, text, fault)
            yield pd.DataFrame(done, columns=names)
        if repair:
            yield pd.DataFrame([finished()], columns=names)

    found = _ordered(turns).drop("copy").mapInPandas(
        walk, "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")
    return _named(found, turns)


def repaired(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits that :func:`repair_plans` finds.

    Returns ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).  Conversations
    of which nothing is left have no rows.
    """
    rows = _ordered(turns)
    plans = repair_plans(turns)
    plans = plans.select(
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conversation"),
        F.lit(0).cast("long").alias("turn"), F.lit(False).alias("numbered"), F.lit("").alias("role"),
        F.col("audit").alias("text"), F.lit(0).alias("copy"), F.lit("plan").alias("fault"))
    both = plans.withColumn("plan", F.lit(0)).union(rows.withColumn("plan", F.lit(1)))
    both = both.repartition("conversation").sortWithinPartitions(
        "conversation", "plan", "numbered", "turn", "role", "text", "copy").drop("plan", "turn", "numbered", "copy")

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []

            def keep(letter: str, role: str, text: str) -> None:
                nonlocal state, place
                if letter != "K":
                    role = DUE[state][0]
                state = KEPT[state, role[:1]]
                kept.append((conversation, place, role, text, letter))
                place += 1

            for conversation, role, text, fault in batch.itertuples(index=False, name=None):
                if fault == "plan":
                    letters, at, state, place = text, 0, START, 0
                else:
                    if letters[at] != "D":
                        keep(letters[at], role, text)
                    at += 1
                while at < len(letters) and letters[at] == "I":
                    keep("I", "", "")
                    at += 1
            yield pd.DataFrame(kept, columns=["conversation", "place", "role", "text", "edit"])

    return _named(both.mapInPandas(edit, "conversation string, place long, role string, text string, edit string"), turns)
