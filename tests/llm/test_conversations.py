"""Repaired conversations against a search through all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256
from itertools import product

from vigilog.llm import conversations
from vigilog.llm.conversations import repair_plans, repaired

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def sha(lines: list[str]) -> str:
    return sha256("\n".join(lines).encode()).hexdigest()


def all_repairs(rows: list[tuple]) -> tuple[int, str, str]:
    """The least cost, its first letters and the hash of the result, by trying every sequence of edits."""
    found, seen = [], set()
    bad = []
    for _, role, text in rows:
        bad.append(not text.strip() or (role, text) in seen)
        seen.add((role, text))
    for edits in product("DKR", repeat=len(rows)):
        for inserted in product(range(3), repeat=len(rows) + 1):
            cost, letters, state, lines = 0, "", "", []
            try:
                for k in range(len(rows) + 1):
                    for _ in range(inserted[k]):
                        due = "assistant" if state == "u" else "user"
                        cost, letters, state = cost + 2, letters + "I", due[0]
                        lines.append(due + ":")
                    if k == len(rows):
                        break
                    _, role, text = rows[k]
                    letters += edits[k]
                    if edits[k] == "D":
                        cost += 3
                        continue
                    if edits[k] == "R":
                        cost, role = cost + 2, "assistant" if state == "u" else "user"
                    if bad[k] or role[:1] == "" or role[0] not in NEXT[state]:
                        raise ValueError
                    cost += text.strip()[-1] not in ".!?"
                    state = role[0]
                    lines.append(f"{role}:{text}")
            except ValueError:
                continue
            if state in ("", "a"):
                found.append((cost, letters, sha(lines)))
    return min(found)


def test_cheapest_edits(spark):
    rng = random.Random(5)
    rows = []
    for conv_id in range(60):
        for turn in range(rng.randint(1, 4)):
            rows.append((conv_id, turn, rng.choice(["user", "assistant", "system", "tool"]),
                         rng.choice(["Yes.", "No!", "and then", "", " \n"])))
    found = {x.conv_id: x for x in repair_plans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 60
    for conv_id, plan in found.items():
        mine = [x[1:] for x in rows if x[0] == conv_id]
        assert (plan.cost, plan.audit, plan.repaired_sha256) == all_repairs(mine), mine


def test_faults_and_turns(spark):
    rows = [(1, 5, "user", "One?"), (1, 2, "system", "Be brief."), (1, 5, "user", "One?"), (1, 8, "assistant", "Well"),
            (2, None, None, None), (3, None, "user", "Hello."), (None, 1, "assistant", "Who?")]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as fault", "'x' as conversation", "2 as copy")
    found = {x.conv_id: x for x in repair_plans(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (4, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (4, "KKDK")
    assert (found[2].blank, found[2].gaps, found[2].audit, found[2].repaired_sha256) == (1, 0, "D", sha([]))
    assert found[3].audit == "KI" and found[None].audit == "IK"
    assert [tuple(x) for x in repaired(turns).where("conv_id = 1").orderBy("place").collect()] == [
        (1, 0, "system", "Be brief.", "K"), (1, 1, "user", "One?", "K"), (1, 2, "assistant", "Well", "K")]


def test_long_conversation_spills(monkeypatch):
    monkeypatch.setattr(conversations, "IN_MEMORY", 1000)
    repair = conversations.Repair()
    for turn in range(200_000):
        repair.add("user" if turn % 2 == 0 else "assistant", f"{turn}.", "")
    cost, audit, digest = repair.finish()
    assert cost == 0 and audit == "K" * 200_000
    assert digest == sha([f"{'assistant' if k % 2 else 'user'}:{k}." for k in range(200_000)])


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_plans(empty).count() == 0
    assert repaired(empty).count() == 0
