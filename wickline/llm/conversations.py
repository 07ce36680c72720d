"""Repair of conversations whose turns don't alternate, with the cheapest list of edits.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Each turn can be kept, given the other role or deleted, and empty
turns can be inserted. The audit of a conversation is the string of its edits'
initials: D, I, K or R. Of the cheapest audits the one that comes first in ASCII
order is taken.

The search goes turn by turn and remembers the best audit for each role that the
repaired conversation may have reached. Audits share their beginnings as linked
nodes, so remembering one costs a node and not a string. Equally cheap audits are
compared where they part: links to ancestors at powers of two and hashes of whole
audits find that place in a few steps, and equal hashes are checked letter by
letter.

Turns are dealt to tasks in order, so a long conversation may span many of them.
Each task then searches its part from every role that the turns before it may
have reached, and the parts are put together afterwards.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.tables import map_texts, materialised

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
#: Turns of one conversation that are searched and held in memory together.
BLOCK_TURNS = 10_000

SPACE = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: The role that must come next, its place among the states and its initial.
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: States in which a repaired conversation may end.
WHOLE = (START, ASSISTANT)

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = "conv string, blank long, duplicate long, truncated long, illegal long, numbers long, low long, high long, cost long, audit string"
RESULT = f"{COUNTS}, repaired_sha256 string"
EDITS = f"{COUNTS}, part int, block int"
BLOCK = f"{RESULT}, part int, block int, whole boolean, first string, last string, found string, roles array<string>, texts array<string>"


class Audits:
    """Strings that grow at the end and share their beginnings. Node 0 is the empty string."""

    def __init__(self) -> None:
        self.letter, self.size, self.hash = [""], [0], [0]
        self.up: list[list[int]] = [[]]  # ancestors 1, 2, 4, ... letters back

    def add(self, node: int, letter: str) -> int:
        """The string of ``node`` with one more letter."""
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.up.append(up)
        self.letter.append(letter)
        self.size.append(self.size[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % ((1 << 61) - 1))
        return len(self.up) - 1

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def _back(self, node: int, steps: int) -> int:
        while steps:
            k = steps.bit_length() - 1
            node, steps = self.up[node][k], steps - (1 << k)
        return node

    def _same(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; they need no look beyond a node that they share."""
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether the first string comes before the second in ASCII order."""
        size = min(self.size[a], self.size[b])
        x, y = self._back(a, self.size[a] - size), self._back(b, self.size[b] - size)
        if self.hash[x] == self.hash[y]:
            return self.size[a] < self.size[b] if self._same(x, y) else self.text(a) < self.text(b)
        for k in reversed(range(size.bit_length())):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if not self._same(self.up[x][0], self.up[y][0]):  # different beginnings with one hash
            return self.text(a) < self.text(b)
        return self.letter[x] < self.letter[y]


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial and initial == ROLE[NEXT[state]][0] else None


def search(turns: list[tuple[str, str]], start: int) -> dict[int, tuple[int, str]]:
    """Cost and audit of the best repair from ``start`` to every state that can be reached.

    Each turn has its role's initial and its fault, if any.
    """
    audits = Audits()

    def best(options: dict[int, list[tuple[int, int, str]]]) -> dict[int, tuple[int, int]]:
        """The cheapest audit for each state, from costs, nodes and next letters."""
        chosen = {}
        for state, ways in options.items():
            least = min(cost for cost, _, _ in ways)
            nodes = [audits.add(node, letter) if letter else node for cost, node, letter in ways if cost == least]
            first = nodes[0]
            for node in nodes[1:]:
                first = node if audits.less(node, first) else first
            chosen[state] = least, first
        return chosen

    def with_inserts(states: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        """Reach states by empty turns where that is as cheap; leave out states that can't lead to the best repair."""
        changed = list(states)
        while changed:
            state = changed.pop()
            cost, to = states[state][0] + INSERT_COST, NEXT[state]
            if to in states and states[to][0] < cost:
                continue
            node = audits.add(states[state][1], "I")
            if to not in states or cost < states[to][0] or audits.less(node, states[to][1]):
                states[to] = cost, node
                changed.append(to)
        # What can follow the start or a system turn can follow an assistant's, if a system turn is deleted.
        spare = states[ASSISTANT][0]
        excess = {START: spare + DELETE_COST, SYSTEM: spare}
        return {state: best for state, best in states.items() if best[0] <= excess.get(state, best[0])}

    states = with_inserts({start: (0, 0)})
    for initial, fault in turns:
        extra, options = TRUNCATED_COST if fault == "truncated" else 0, {}
        for state, (cost, node) in states.items():
            options.setdefault(state, []).append((cost + DELETE_COST, node, "D"))
            if fault not in ("blank", "duplicate"):
                options.setdefault(NEXT[state], []).append((cost + REROLE_COST + extra, node, "R"))
                kept = _kept(state, initial)
                if kept is not None:
                    options.setdefault(kept, []).append((cost + KEEP_COST + extra, node, "K"))
        states = with_inserts(best(options))
    return {state: (cost, audits.text(node)) for state, (cost, node) in states.items()}


def repaired(audit: str, roles: list[str], texts: list[str], state: int = START) -> tuple[list[str], int]:
    """Lines ``role:text`` that the edits leave, and the state reached."""
    lines, turn = [], 0
    for letter in audit:
        if letter == "K":
            lines.append(f"{roles[turn]}:{texts[turn]}")
            state = _kept(state, roles[turn][:1])
        elif letter != "D":
            state = NEXT[state]
            lines.append(f"{ROLE[state]}:{texts[turn] if letter == 'R' else ''}")
        turn += letter != "I"
    return lines, state


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _fault(turn: dict, before: dict | None) -> str:
    """A turn's first fault; ``before`` is the turn right before it."""
    text = turn["text"].rstrip(SPACE)
    if not text:
        return "blank"
    same = before is not None and all(turn[c] == before[c] for c in ("conv", "turn", "role", "text"))
    if turn["later"] or same:
        return "duplicate"
    return "" if text[-1] in ".!?" else "truncated"


def _blocks(batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Repair conversations that a task holds whole; of others, search the block that it holds."""
    part, block, turns, faults = TaskContext.get().partitionId(), 0, [], []

    def close(whole: bool) -> pa.RecordBatch:
        roles, texts = ([t[c] for t in turns] for c in ("role", "text"))
        initials, numbers = [role[:1] for role in roles], sorted({t["turn"] for t in turns} - {None})
        row = {name: faults.count(name) for name in FAULTS}
        row |= {"conv": turns[0]["conv"], "part": part, "block": block, "whole": whole, "illegal": _illegal(initials)}
        row |= {"numbers": len(numbers), "low": min(numbers, default=None), "high": max(numbers, default=None)}
        codes = list(zip(initials, faults))
        if whole:
            found = search(codes, START)
            row["cost"], row["audit"] = min(found[s] for s in WHOLE if s in found)
            lines, _ = repaired(row["audit"], roles, texts)
            row["repaired_sha256"] = sha256("\n".join(lines).encode()).hexdigest()
        else:
            row |= {"first": initials[0], "last": initials[-1], "roles": roles, "texts": texts}
            row["found"] = json.dumps([[s, end, *way] for s in STATES for end, way in search(codes, s).items()])
        return pa.RecordBatch.from_pylist([row], schema)

    begun, before = False, None  # the task's first conversation may have begun in another task
    for batch in batches:
        for turn in batch.to_pylist():
            new = before is not None and turn["conv"] != before["conv"]
            if new or len(turns) == size:
                yield close(begun and new)
                begun, block, turns, faults = new, block + 1, [], []
            faults.append(_fault(turn, before))
            turns.append(turn)
            before = turn
    if turns:
        yield close(False)


def _join_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Choose each block's edits so that the whole conversation's audit is the best; one row for each block."""
    blocks = blocks.sort_values(["part", "block"])
    ways = {START: (0, "", ())}
    for found in blocks["found"]:
        options = {}
        for start, end, cost, audit in json.loads(found):
            if start in ways:
                before = ways[start]
                options.setdefault(end, []).append((before[0] + cost, before[1] + audit, (*before[2], len(audit))))
        ways = {end: min(reached) for end, reached in options.items()}
    cost, audit, sizes = min(ways[s] for s in WHOLE if s in ways)
    ends = np.cumsum(sizes).tolist()
    joined = blocks[["conv", "part", "block"]].assign(cost=cost, audit=[audit[e - n : e] for e, n in zip(ends, sizes)])
    for name in (*FAULTS, "illegal", "numbers"):
        joined[name] = blocks[name].sum()
    joined["illegal"] += sum(_illegal([a, b]) for a, b in zip(blocks["last"], blocks["first"][1:]))
    joined["numbers"] -= sum(a == b for a, b in zip(blocks["high"], blocks["low"][1:]))  # a number on both sides of a seam
    joined["low"], joined["high"] = blocks["low"].min(), blocks["high"].max()
    return joined


def _finish(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Results of conversations whose blocks come in order, each behind its edits."""
    edits, audit, state, digest, between = None, [], START, None, ""

    def close() -> pa.RecordBatch:
        row = edits | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
        return pa.RecordBatch.from_pylist([{name: row[name] for name in schema.names}], schema)

    for batch in batches:
        for r in batch.to_pylist():
            if r["texts"] is None:
                if edits is None or r["conv"] != edits["conv"]:
                    if edits is not None:
                        yield close()
                    audit, state, digest, between = [], START, sha256(), ""
                edits = r
                audit.append(r["audit"])
                continue
            lines, state = repaired(edits["audit"], r["roles"], r["texts"], state)
            if lines:
                digest.update((between + "\n".join(lines)).encode())
                between = "\n"
    if edits is not None:
        yield close()


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The audit of every conversation in ``turns`` (conv, turn, role, text), with its faults counted.

    Turns go by number, those without one first; equal numbers go by role and
    text. A NULL conv, role or text counts as one space. A turn's first fault
    counts: ``blank``, ``duplicate`` of an earlier one, or ``truncated`` before a
    sentence ends. Blank and duplicate turns must go. ``gaps`` are numbers
    missing between the least and the greatest, ``illegal`` neighbours whose
    roles don't follow each other. ``repaired_sha256`` is a checksum of the
    repaired turns, written as ``role:text`` in lines. ``conv`` comes back as text.
    """
    spark, space = turns.sparkSession, F.lit(" ")
    spaced = turns.select(
        F.coalesce(F.col("conv").cast("string"), space).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(c, space).alias(c) for c in ("role", "text")),
    )
    spaced = spaced.withColumn("said", F.xxhash64("role", "text"))
    first = spaced.groupBy("conv", "said").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
    later = F.coalesce(F.struct("turn") != F.col("first"), F.lit(False))
    flagged = spaced.join(first.where("times > 1").drop("times"), ["conv", "said"], "left").withColumn("later", later)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        flagged.select("conv", "turn", "role", "text", "later")
        .repartitionByRange(parts, "conv", "turn", "role", F.left("text", F.lit(32)))
        .sortWithinPartitions("conv", "turn", "role", "text")
    )
    block_schema, result_schema = (spark.createDataFrame([], s).toArrow().schema for s in (BLOCK, RESULT))
    blocks = materialised(map_texts(ordered, lambda b: _blocks(b, block_schema, block_turns), BLOCK), "turn-blocks")
    parted = blocks.where("NOT whole")
    result = [c.split()[0] for c in RESULT.split(", ")]
    edits = parted.drop("roles", "texts", "whole", "cost", "audit", "repaired_sha256").groupBy("conv").applyInPandas(_join_blocks, EDITS)
    both = edits.unionByName(parted.select("conv", "part", "block", "roles", "texts"), allowMissingColumns=True)
    both = both.repartition("conv").sortWithinPartitions("conv", "part", "block", F.col("texts").isNotNull())
    joined = map_texts(both, lambda b: _finish(b, result_schema), RESULT)
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("numbers"), F.lit(0)).alias("gaps")
    return blocks.where("whole").select(*result).unionByName(joined).select(
        "conv", gaps, *FAULTS, "illegal", "cost", "audit", "repaired_sha256"
    )
