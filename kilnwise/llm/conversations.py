"""Repair of conversations whose turns were lost, emptied, repeated, cut off or mislabelled.

A sound conversation may open with a system turn; then user and assistant take turns, and the
assistant has the last word. Turns can be kept, deleted, given to the other speaker, or
inserted empty, each at a price. The cheapest edits of a conversation depend only on its
signature: one letter per turn for the role and the fault.

Signatures are sorted by their ends, which makes them an automaton that shares suffixes: each
node is one distinct rest of a conversation. For every node and every state of the grammar,
the cheapest way to the end is found once, from the end backwards, and serves all
conversations with that rest. A task keeps only the nodes of the current signature.

A conversation is read in order, so its turns pass through one task. That task holds a few
bytes of a turn at most, never the whole conversation's texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilnwise.sources.workspace import shared_dir, ship_package

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
RELABELLED, DELETED, INSERTED, CUT_OFF = 2, 3, 2, 1

# States of the grammar: nothing yet, after the system turn, after a user, after an assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_TURN = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}


class Rest(NamedTuple):
    """Cheapest edits of one rest of a conversation, per grammar state it may start in.

    ``costs`` are above ``base``; ``ranks`` order the states' edits as text; ``edits`` holds for
    each state the edits up to and including the next turn and the state that follows.
    """

    base: int
    costs: tuple[int, ...]
    ranks: tuple[int, ...]
    edits: tuple[tuple[str, int], ...]


END = Rest(0, (0, 2 * INSERTED, INSERTED, 0), (0, 2, 1, 0), (("", 0), (INSERT * 2, 3), (INSERT, 3), ("", 3)))


@lru_cache(maxsize=None)
def _before(turn: str, costs: tuple[int, ...], ranks: tuple[int, ...]) -> Rest:
    """The rest that starts one ``turn`` earlier. Few combinations occur, so they are remembered."""
    ways = []
    for state in range(4):
        options, at = [], state
        for inserted in range(3):
            steps = [(DELETE, DELETED, at)]
            if turn != "d":
                late = CUT_OFF * turn.isupper()
                steps.append((REROLE, RELABELLED + late, _TURN[at][1]))
                if (at, turn.lower()) in _NEXT:
                    steps.append((KEEP, late, _NEXT[at, turn.lower()]))
            options += [(inserted * INSERTED + cost + costs[to], INSERT * inserted + edit, ranks[to], to) for edit, cost, to in steps]
            at = _TURN[at][1]
        ways.append(min(options))
    base = min(w[0] for w in ways)
    order = sorted({w[1:3] for w in ways})
    return Rest(base, tuple(w[0] - base for w in ways), tuple(order.index(w[1:3]) for w in ways), tuple((w[1], w[3]) for w in ways))


def cheapest_edits(reversed_signatures: Iterator[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits of each signature; sorted input shares the work for equal endings."""
    rests, known, found = [END], "", (0, "")
    for signature in reversed_signatures:
        shared = len(commonprefix((known, signature)))
        if not shared == len(known) == len(signature):
            del rests[shared + 1 :]
            for turn in signature[shared:]:
                rest = _before(turn, *rests[-1][1:3])
                rests.append(rest._replace(base=rest.base + rests[-1].base))
            known, state, edits = signature, 0, []
            for rest in reversed(rests):
                edit, state = rest.edits[state]
                edits.append(edit)
            found = (rests[-1].base + rests[-1].costs[0], "".join(edits))
        yield found


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with null roles and texts as empty ones, and what orders turns of equal number."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("_digest"))


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("_digest")]


def faults(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its signature.

    Returns conv_id; gaps (turn numbers missing between the first and the last); blank, duplicate and
    truncated (turns by their first such fault: no text, role and text seen earlier, no closing mark);
    illegal (neighbours out of turn); signature.
    """
    ended = F.rtrim("text", F.lit(SPACE))
    small = _turns(conversations).select(
        "conv_id", "turn", "role", "_digest", (ended == "").alias("_blank"), (~F.right(ended, F.lit(1)).isin(".", "!", "?")).alias("_cut_off")
    ).repartition("conv_id")
    within = Window.partitionBy("conv_id").orderBy(*_order())
    initial = F.substring("role", 1, 1)
    placed = small.select(
        "*", F.row_number().over(within).alias("_at"), F.lag("turn").over(within).alias("_turn_before"), F.lag(initial).over(within).alias("_initial_before")
    )
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "_digest").orderBy("_at")) > 1
    fault = F.when(F.col("_blank"), "blank").when(F.col("_seen"), "duplicate").when(F.col("_cut_off"), "truncated")
    marked = placed.withColumn("_seen", seen).withColumn("_fault", fault)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("_fault").isin("blank", "duplicate"), "d").when(F.col("_fault") == "truncated", F.upper(known)).otherwise(known)
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_turn_before"))
    illegal = F.col("_initial_before").isNotNull() & ~F.concat("_initial_before", initial).isin("su", "ua", "au")
    letters = F.transform(F.array_sort(F.collect_list(F.struct("_at", letter.alias("_letter")))), lambda x: x["_letter"])
    return marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("_fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        F.count_if(illegal).alias("illegal"),
        F.array_join(letters, "").alias("signature"),
    )


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def signatures() -> Iterator[str]:
        for batch in batches:
            if len(batch):
                held.append(batch.drop(columns="_reversed"))
                yield from batch["_reversed"]

    held: list[pd.DataFrame] = []
    solved = []
    for found in cheapest_edits(signatures()):
        solved.append(found)
        if len(solved) == len(held[0]):
            yield held.pop().assign(cost=[s[0] for s in solved], audit=[s[1] for s in solved])
            solved = []


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """The columns of :func:`faults` without the signature, the lowest cost and the edits (audit).

    Edits are one letter each: K keeps a turn, R gives it to the speaker whose turn it is, D deletes
    it, I inserts an empty one. Among equally cheap edits the first as text counts.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    shared_dir(spark)
    found = faults(conversations).withColumn("_reversed", F.reverse("signature")).drop("signature").checkpoint()
    # The id splits a frequent signature over several tasks.
    order = ["_reversed", "conv_id"]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.drop("_reversed").schema)
    return found.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_solve, f"{fields}, cost long, audit string")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns of sorted conversations after their edits; a conversation's edits come before its turns."""
    conv, edits, at, state, place = None, "", 0, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, state, place
        while at < len(edits) and edits[at] == INSERT:
            role, state = _TURN[state]
            at, place = at + 1, place + 1
            yield conv, place - 1, role, ""

    for batch in batches:
        rows: list[tuple] = []
        for conv_id, role, text, audit in zip(batch["conv_id"], batch["role"], batch["text"], batch["audit"], strict=True):
            if audit is not None:
                rows += inserted()
                conv, edits, at, state, place = conv_id, audit, 0, 0, 0
                continue
            rows += inserted()
            edit, at = edits[at], at + 1
            if edit == DELETE:
                continue
            if edit == REROLE:
                role, state = _TURN[state]
            else:
                state = _NEXT[state, role[0]]
            rows.append((conv, place, role, text))
            place += 1
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])
    yield pd.DataFrame(list(inserted()), columns=["conv_id", "turn", "role", "text"])


def repaired_turns(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The conversations after the edits of ``plan``: conv_id, turn (from 0), role, text.

    Each conversation's turns are in one partition, together and in order.
    """
    ship_package(conversations.sparkSession)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    turns = _turns(conversations).select("*", F.lit(None).cast("string").alias("audit"))
    edits = plan.select("conv_id", *(F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text", "_digest")), "audit")
    order = ["conv_id", F.col("audit").isNull(), *_order()]
    rows = turns.unionByName(edits).repartition("conv_id").sortWithinPartitions(*order)
    return rows.select("conv_id", "role", "text", "audit").mapInPandas(_apply, f"conv_id {id_type}, turn int, role string, text string")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conv, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
            if digest is None or conv_id != conv:
                if digest:
                    done.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
    if digest:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv_id", "sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation as lines of ``role:text``, for turns as :func:`repaired_turns` returns them."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "role", "text").mapInPandas(_digest, f"conv_id {id_type}, sha256 string")
