"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import heapq
import random
import re

from pulsegrid.llm import conversations

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        shown = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def best_by_search(turns):
    """Cheapest edits, then the first in the alphabet, by Dijkstra over (cost, edits)."""
    faults = faults_of(turns)
    queue = [(0, "", 0, "", ())]
    done = set()
    while queue:
        cost, edits, at, state, lines = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, "\n".join(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        made = "a" if state == "u" else "u"
        full = {"u": "user", "a": "assistant"}[made]
        heapq.heappush(queue, (cost + 3, edits + "I", at, made, (*lines, full + ":")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, state, lines))
            if faults[at] in ("", "truncated"):
                extra = 3 if faults[at] else 0
                heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, made, (*lines, f"{full}:{text}")))
                if (role or "-")[:1] in tuple(NEXT[state]):
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, role[0], (*lines, f"{role}:{text}")))


def wanted(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", hashlib.md5((t[2] or "").encode()).digest() if t[2] is not None else b""))
    numbers = [t[0] for t in turns if t[0] is not None]
    faults = faults_of(turns)
    initials = [(t[1] or "-")[:1] or "-" for t in turns]
    cost, edits, text = best_by_search(turns)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in text.split("\n") if line)) or "\n" in text
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, edits, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_match_a_search_over_all_edits(spark):
    draw = random.Random(4)
    talks = {}
    for conv in range(250):
        turns = [(None if draw.random() < 0.05 else n * draw.choice([1, 1, 700]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
                  draw.choice([None, "", " \n", "é", "no.", "no. \n", "why?"]) if draw.random() < 0.3 else f"text {n}{draw.choice(['.', '!', ''])}")
                 for n in range(draw.randrange(1, 14))]
        talks[conv] = turns + [t for t in turns if draw.random() < 0.15]
    talks[None] = [(1, "user", "Hi."), (2, "assistant", "Ho.")]
    talks[900] = [(n, "user" if n % 2 else "assistant", f"{n}.") for n in range(1, 1301)]
    rows = [(conv, *turn, 1, "x") for conv, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int, same string")
    keys = spark.createDataFrame([(conv,) for conv in [*talks, 901]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_reports(turns, keys).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got.pop(901) == empty and got[900][6] == "K" * 1300
    assert got == {conv: wanted(turns) for conv, turns in talks.items()}
    assert conversations.repair_reports(turns.limit(0), keys.limit(0)).isEmpty()


def test_repaired_messages(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "user", "So.")],
                                  "conv_id long, turn long, role string, text string")
    repair = conversations.Repair(turns)
    assert [tuple(r) for r in repair.messages().orderBy("place").collect()] == [(1, 0, "user", "Why?"), (1, 1, "assistant", "So.")]
    assert repair.reports().first().audit == "KDR"


def test_stored_cost_vectors_grow_with_the_root_of_the_length():
    letters = "eeii" * 2500 + "e"
    cost, edits = conversations.cheapest_edits(letters)
    assert len(edits.gi_frame.f_locals["stored"]) <= 101
    assert cost == sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for some, _ in edits for e in some)
