"""Conversation repair against a search over whole edit strings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from kilnwise.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_repair(signature: str) -> tuple[int, str]:
    """Lowest cost and first edits of a signature: every way to go on from every place."""
    turns = {"u": 2, "a": 3}

    @cache
    def rest(i: int, state: int, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(signature) and state in (0, 3) else []
        expected = "a" if state == 2 else "u"
        if inserted < 4:
            ways.append((2, "I", i, turns[expected], inserted + 1))
        if i < len(signature):
            ways.append((3, "D", i + 1, state, 0))
            letter = signature[i]
            if letter != "d":
                late = int(letter.isupper())
                ways.append((2 + late, "R", i + 1, turns[expected], 0))
                if letter.lower() == expected:
                    ways.append((late, "K", i + 1, turns[expected], 0))
                if letter.lower() == "s" and state == 0:
                    ways.append((late, "K", i + 1, 1, 0))
        found = []
        for way in ways:
            cost, edits = (0, "") if len(way) == 2 else rest(*way[2:])
            found.append((way[0] + cost, way[1] + edits))
        return min(found, default=(1000, ""))

    return rest(0, 0, 0)


def test_cheapest_edits_match_a_plain_search():
    rng = random.Random(2)
    signatures = {"".join(rng.choices("suaxdSUA", k=rng.randint(0, 9))) for _ in range(3000)}
    ordered = sorted(signatures, key=lambda s: s[::-1])
    ordered.append(ordered[-1])
    for signature, found in zip(ordered, C.cheapest_edits(s[::-1] for s in ordered), strict=True):
        assert found == plain_repair(signature), signature


def test_repaired_conversations_follow_the_grammar(spark):
    turns = [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "More."), (1, None, "system", "Be kind."),
        (2, 5, "assistant", "Sure."), (3, 1, None, "\t "), (4, 2, "user", None), (4, 3, "tool", "Done!"), (4, 3, "tool", "Done!"),
        (5, None, None, None), (6, 0, "user", "Go on. \n"), (6, 1, "assistant", "Well,"), (7, 0, "", "Odd role."),
    ]
    table = spark.createDataFrame([(*t, "clashing name") for t in turns], SCHEMA)
    plan = C.plan_repairs(table)
    rows = {r.conv_id: r for r in plan.collect()}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in rows.items()}
    assert counts == {
        1: (2, 0, 1, 0, 1, 5, "KKKDKI"), 2: (0, 0, 0, 0, 0, 2, "IK"), 3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 1, 1, 0, 2, 9, "DDD"), 5: (0, 1, 0, 0, 0, 3, "D"), 6: (0, 0, 0, 1, 0, 1, "KK"), 7: (0, 0, 0, 0, 0, 3, "D"),
    }
    repaired = C.repaired_turns(table, plan)
    lines: dict[int, list[str]] = {}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.turn)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be kind.", "user:Hi?", "assistant:Yes.", "user:More.", "assistant:"], 2: ["user:", "assistant:Sure."], 6: ["user:Go on. \n", "assistant:Well,"],
    }
    digests = {r.conv_id: r.sha256 for r in C.conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in lines.items()}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    plan = C.plan_repairs(empty)
    assert plan.count() == 0 and C.conversation_digests(C.repaired_turns(empty, plan)).count() == 0
