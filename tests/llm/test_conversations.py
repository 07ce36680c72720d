"""Conversation repair against an exhaustive search in plain Python, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from wickline.llm.conversations import Audits, repair_conversations, search


def edited(turns):
    """The cheapest audit, with its cost and lines: every edit of every turn is tried, strings are compared whole."""
    follow = {"": "u", "s": "u", "a": "u", "u": "a"}
    name = {"u": "user", "a": "assistant"}

    def insert(states):
        for _ in range(3):
            for last, (cost, audit, lines) in list(states.items()):
                to = follow[last]
                way = (cost + 3, audit + "I", (*lines, name[to] + ":"))
                states[to] = min(states.get(to, way), way)
        return states

    states = insert({"": (0, "", ())})
    for role, text, fault in turns:
        new = defaultdict(list)
        for last, (cost, audit, lines) in states.items():
            new[last].append((cost + 4, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 * (fault == "truncated")
            to = follow[last]
            new[to].append((cost + 3 + extra, audit + "R", (*lines, f"{name[to]}:{text}")))
            if role[:1] == to or (role[:1] == "s" and last == ""):
                new[role[:1]].append((cost + extra, audit + "K", (*lines, f"{role}:{text}")))
        states = insert({last: min(ways) for last, ways in new.items()})
    return min(states[last] for last in ("", "a") if last in states)


def plain(turns):
    """What is found in one conversation's (turn, role, text), in order: all results but its name."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, faulty = set(), []
    for _, role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faulty.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faulty, faulty[1:]))
    cost, audit, lines = edited(faulty)
    counts = [sum(f == name for _, _, f in faulty) for name in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(rng, n):
    texts = ["Yes.", "No", " \t", "", "What?", "Well then!", "and so"]
    roles = ["user", "assistant", "system", "tool", "", "user", "assistant"]
    return [(rng.choice([None, *range(n // 2 + 1)]), rng.choice(roles), rng.choice(texts) + rng.choice(["", f" {k}."])) for k in range(n)]


def test_long_and_short_conversations(spark):
    rng = random.Random(3)
    convs = {str(c): made_up(rng, n) for c, n in enumerate([1, 2, 3, 5, 8, 13, 900, 400, 1, 2])}
    convs["all alike"] = [(1, "user", "Same.")] * 70
    convs["users only"] = [(k, "user", f"{k}.") for k in range(120)]
    rows = [(c, *turn) for c, turns in convs.items() for turn in turns]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv string, turn long, role string, text string")
    got = {r.conv: tuple(r)[1:] for r in repair_conversations(turns, block_turns=50).collect()}
    assert got == {c: plain(turns) for c, turns in convs.items()}
    assert repair_conversations(turns.limit(0)).count() == 0


def test_nulls_count_as_a_space(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), ("a", None, "user", "Hi.")]
    got = repair_conversations(spark.createDataFrame(rows, "conv string, turn int, role string, text string")).collect()
    assert {r.conv: (r.blank, r.audit, r.gaps) for r in got} == {" ": (1, "DKI", 0), "a": (0, "KI", 0)}


def test_search_finds_the_least_of_the_cheapest():
    rng = random.Random(4)
    for _ in range(300):
        turns = [(rng.choice("uasx"), rng.choice(["", "", "truncated", "blank"])) for _ in range(rng.randint(0, 9))]
        found = search(turns, 0)
        want = edited([(role, "", fault) for role, fault in turns])
        assert min(found[s] for s in (0, 3) if s in found) == want[:2]


def test_shared_strings_compare_like_strings():
    rng, audits = random.Random(5), Audits()
    nodes = {0: ""}
    for _ in range(3000):
        node, letter = rng.choice(list(nodes)[-40:]), rng.choice("DDDIKR")
        nodes[audits.add(node, letter)] = nodes[node] + letter
    for _ in range(3000):
        a, b = rng.choices(list(nodes), k=2)
        assert audits.less(a, b) == (nodes[a] < nodes[b]) and audits.text(a) == nodes[a]
    audits.hash = [0] * len(audits.hash)  # every hash collides
    for _ in range(1000):
        a, b = rng.choices(list(nodes), k=2)
        assert audits.less(a, b) == (nodes[a] < nodes[b])
