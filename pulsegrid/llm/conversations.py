"""Repairing the turn structure of conversations at least cost.

A well-formed conversation has an optional system turn and then one or more
exchanges of a user and an assistant turn.  Turns can be kept, given another
role, deleted or inserted; of the cheapest repairs, the one whose edits come
first in the alphabet (Delete, Insert, Keep, Rerole) is taken.

The least cost to finish a conversation from each turn on is found backwards.
Only every n-th of these cost vectors is stored, with n the square root of the
length; the walk forwards, which picks the edits, recomputes the others block by
block.  Texts stay out of it: each turn is one letter, and a conversation's turns
are gathered in ranges of turn numbers, so even one that holds much of the
corpus moves as short strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.stages import written

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Turn numbers whose rows are gathered in one row.
RANGE = 1024
BLANKS = " \t\n\x0b\x0c\r"

ROLES = "sua-"  # initials of the known roles; any other is "-"
FAULTS = ("none", "truncated", "duplicate", "blank")
FULL_ROLE = {"u": "user", "a": "assistant"}
#: State (last role so far, "" at the start) after a turn of each role that may follow it.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
STATES = tuple(FOLLOWS)
#: Least cost to complete a conversation that ends in each state.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def _made(state: str) -> str:
    """The role that an inserted or reroled turn gets after ``state``."""
    return "a" if state == "u" else "u"


def _options(letter: str, after: Costs, state: str) -> list[tuple[str, int, str]]:
    """Edits of one turn in alphabetical order, with the cost from there on and the new state."""
    role, fault = ROLES[(ord(letter.lower()) - 97) // 4], FAULTS[(ord(letter.lower()) - 97) % 4]
    options = [("D", DELETE + after[STATES.index(state)], state)]
    if letter.islower() and fault in ("none", "truncated"):
        extra = TRUNCATED if fault == "truncated" else 0
        if role in FOLLOWS[state]:
            options.append(("K", KEEP + extra + after[STATES.index(role)], role))
        options.append(("R", REROLE + extra + after[STATES.index(_made(state))], _made(state)))
    return options


@cache
def _before(letter: str, after: Costs) -> tuple[Costs, int]:
    """Costs before a turn, less their minimum, and that minimum."""
    costs = {state: min(cost for _, cost, _ in _options(letter, after, state)) for state in STATES}
    for state in ("u", "a", "", "s"):
        costs[state] = min(costs[state], INSERT + costs[_made(state)])
    least = min(costs.values())
    return tuple(costs[state] - least for state in STATES), least


@cache
def _step(letter: str, after: Costs, state: str) -> tuple[str, str, str]:
    """Edits that the cheapest repair makes up to this turn's own, the roles they write, and the new state.

    A kept turn writes "=".
    """
    costs, least = _before(letter, after)
    edits = roles = ""
    while True:
        here = costs[STATES.index(state)] + least
        options = _options(letter, after, state)
        options.insert(1, ("I", INSERT + costs[STATES.index(_made(state))] + least, _made(state)))
        edit, _, state = next(option for option in options if option[1] == here)
        edits += edit
        roles += {"D": "", "K": "="}.get(edit, state)
        if edit != "I":
            return edits, roles, state


def cheapest_edits(letters: str) -> tuple[int, Iterator[tuple[str, str]]]:
    """The least cost, and the edits and written roles for each turn, then those after the last."""
    width = isqrt(len(letters)) + 1
    stored, costs, total = {}, END, 0
    for at in range(len(letters) - 1, -1, -1):
        if (at + 1) % width == 0:
            stored[at + 1] = costs
        costs, least = _before(letters[at], costs)
        total += least

    def walk() -> Iterator[tuple[str, str]]:
        state = ""
        for start in range(0, len(letters), width):
            block = letters[start:start + width]
            after = [stored.get(start + width, END)]
            for letter in block[:0:-1]:
                after.append(_before(letter, after[-1])[0])
            for letter in block:
                edits, roles, state = _step(letter, after.pop(), state)
                yield edits, roles
        yield {"s": ("II", "ua"), "u": ("I", "a")}.get(state, ("", ""))

    return total + costs[0], walk()


def _repair(ranges: list[str]) -> Iterator[dict]:
    """One row per range of turns: what it becomes; the first one also carries the report."""
    letters = "".join(ranges)
    cost, edits = cheapest_edits(letters)
    rows, audit, place = [], [], 0
    for number, part in enumerate(ranges):
        sources, written_roles, source = [], [], -1
        for letter in part:
            source += letter.islower()
            some, roles = next(edits)
            audit.append(some)
            sources += [None] * (len(roles) - 1) + [source] if some[-1] != "D" else [None] * len(roles)
            written_roles.append(roles)
        if number == len(ranges) - 1:
            some, roles = next(edits)
            audit.append(some)
            sources += [None] * len(roles)
            written_roles.append(roles)
        rows.append({"range": number, "first": place, "sources": sources, "roles": "".join(written_roles), "report": None})
        place += len(sources)
    numbers = [ord(letter.lower()) - 97 for letter in letters]
    initials = "".join(ROLES[n // 4] for n in numbers)
    faults = [n % 4 for n in numbers]
    rows[0]["report"] = {
        "blank": faults.count(3), "duplicate": faults.count(2), "truncated": faults.count(1),
        "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))),
        "cost": cost, "audit": "".join(audit)}
    yield from rows


_REPORT = "struct<blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string>"


def _letter(role: Column, fault: Column) -> Column:
    """The letter that stands for a turn of this role and fault."""
    initial = F.substring(role, 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return F.char(97 + 4 * number + fault)


class Repair:
    """The cheapest repair of every conversation in ``turns``.

    ``turns`` has a conversation key, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns go by number, nulls first, then by role and text.
    The first fault of each counts: blank (no visible character, or null),
    duplicate (role and text seen earlier), truncated (the last visible character
    is none of ``.!?``).  Blank and duplicate turns have to go; a truncated one
    costs extra if it stays.  Roles count by their first letter: s, u or a.
    Rows with a null key form one conversation.
    """

    def __init__(self, turns: DataFrame, key: str = "conv_id") -> None:
        self.key = key
        shown = F.rtrim(F.col("text"), F.lit(BLANKS))
        self.turns = turns.select(F.struct(F.col(key).alias("key")).alias("conv"), F.col("turn").cast("long").alias("turn"),
                                  "role", "text", F.unhex(F.md5("text")).alias("digest"))
        fault = F.when(F.coalesce(shown, F.lit("")) == "", 3).when(F.substring(shown, -1, 1).isin(*".!?"), 0).otherwise(1)
        rows = (self.turns.select("conv", "turn", F.struct("conv", "role", "digest").alias("same"), fault.alias("fault"))
                .groupBy("conv", "turn", "same", "fault").agg(F.count(F.lit(1)).alias("copies")))
        rows = written(rows, "turns")
        first = rows.groupBy("same").agg(F.min(F.struct("turn")).alias("first"))
        again = (F.struct("turn") != F.col("first")) & (F.col("fault") != 3)
        rows = rows.join(first, "same").withColumn("fault", F.when(again, 2).otherwise(F.col("fault")))
        copy = F.upper(_letter(F.col("same.role"), F.greatest("fault", F.lit(2))))
        rows = rows.withColumn("letters", F.concat(_letter(F.col("same.role"), F.col("fault")),
                                                   F.repeat(copy, (F.col("copies") - 1).cast("int"))))
        ranges = (rows.groupBy("conv", F.floor(F.col("turn") / RANGE).alias("range"))
                  .agg(F.sort_array(F.collect_list(F.struct("turn", "same", "letters"))).alias("rows"))
                  .select("conv", "range", F.transform("rows", lambda r: r["same"]).alias("same"),
                          F.array_join(F.transform("rows", lambda r: r["letters"]), "").alias("letters"),
                          F.size(F.array_distinct(F.filter(F.transform("rows", lambda r: r["turn"]), lambda t: t.isNotNull()))).alias("numbers"),
                          F.array_min(F.transform("rows", lambda r: r["turn"])).alias("low"),
                          F.array_max(F.transform("rows", lambda r: r["turn"])).alias("high")))
        self.ranges = written(ranges, "turn-ranges")
        whole = self.ranges.groupBy("conv").agg(
            F.sort_array(F.collect_list(F.struct("range", "letters"))).alias("ranges"),
            F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"))
        whole = whole.select("conv", "gaps", F.transform("ranges", lambda r: r["range"]).alias("numbers"),
                             F.transform("ranges", lambda r: r["letters"]).alias("letters"))
        kind = turns.schema[key].dataType.simpleString()
        schema = f"conv struct<key:{kind}>, gaps long, range long, first long, sources array<int>, roles string, report {_REPORT}"
        self.edits = written(whole.mapInArrow(_repair_batches, schema), "edits")

    def reports(self) -> DataFrame:
        """Per conversation: missing turn numbers (``gaps``), turns by fault, adjacent
        roles that may not follow each other (``illegal``), ``cost`` and edits (``audit``)."""
        return self.edits.filter("report IS NOT NULL").select(F.col("conv.key").alias(self.key), "gaps", "report.*")

    def _messages(self) -> DataFrame:
        places = self.edits.select("conv", "range", "first", "roles", F.posexplode("sources").alias("at", "source"))
        same = self.ranges.select("conv", F.col("range").alias("of"), "same")
        new = F.substring("roles", F.col("at") + 1, F.lit(1))
        placed = (places.join(same, (places["conv"] == same["conv"]) & places["range"].eqNullSafe(same["of"]))
                  .select(places["conv"], (F.col("first") + F.col("at")).alias("place"), new.alias("new"),
                          F.get("same", F.col("source")).alias("same")))
        texts = self.turns.select(F.struct("conv", "role", "digest").alias("same"), "text").groupBy("same").agg(F.min("text").alias("text"))
        role = F.when(F.col("new") == "u", FULL_ROLE["u"]).when(F.col("new") == "a", FULL_ROLE["a"]).otherwise(F.col("same.role"))
        kept = placed.filter("same IS NOT NULL").join(texts, "same").select("conv", "place", role.alias("role"), "text")
        return kept.unionByName(placed.filter("same IS NULL").select("conv", "place", role.alias("role"), F.lit("").alias("text")))

    def messages(self) -> DataFrame:
        """The repaired conversations: key, ``place`` (from 0), ``role`` and ``text``."""
        return self._messages().select(F.col("conv.key").alias(self.key), "place", "role", "text")

    def digests(self) -> DataFrame:
        """``repaired_sha256`` of each repaired conversation as lines ``role:text``.

        Conversations that are empty after repair have no row.  Texts stream
        through in order, so none is held longer than its batch.
        """
        kind = self.edits.schema["conv"].dataType.simpleString()
        lines = self._messages().select("conv", "place", F.concat("role", F.lit(":"), "text").alias("line"))
        return (lines.repartition("conv").sortWithinPartitions("conv", "place")
                .mapInArrow(_digest_batches, f"conv {kind}, repaired_sha256 string")
                .select(F.col("conv.key").alias(self.key), "repaired_sha256"))


def _repair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        conversations, gaps = batch.column("conv"), batch.column("gaps")
        numbers = batch.column("numbers").to_pylist()
        owners, rows = [], []
        for at, ranges in enumerate(batch.column("letters").to_pylist()):
            for row in _repair(ranges):
                row["range"] = numbers[at][row["range"]]
                rows.append(row)
                owners.append(at)
        owners = pa.array(owners, pa.int64())
        kinds = [("range", pa.int64()), ("first", pa.int64()), ("sources", pa.list_(pa.int32())), ("roles", pa.string()),
                 ("report", pa.struct([(n, pa.int64()) for n in ("blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())]))]
        yield pa.RecordBatch.from_arrays(
            [conversations.take(owners), gaps.take(owners), *(pa.array([row[name] for row in rows], kind) for name, kind in kinds)],
            names=["conv", "gaps", *(name for name, _ in kinds)])


def _digest_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash lines as they come; place 0 begins a new conversation."""
    owner, running = None, None
    for batch in batches:
        owners, digests = [], []
        for at, (place, line) in enumerate(zip(batch.column("place").to_pylist(), batch.column("line").to_pylist())):
            if place == 0:
                if running:
                    owners.append(owner)
                    digests.append(running.hexdigest())
                owner, running = batch.column("conv").slice(at, 1), hashlib.sha256(line.encode())
            else:
                running.update(b"\n" + line.encode())
        if digests:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(owners), pa.array(digests)], names=["conv", "repaired_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([owner, pa.array([running.hexdigest()])], names=["conv", "repaired_sha256"])


def repair_reports(turns: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """A report with the digest of the repaired text for every key in ``conversations``.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    repair = Repair(turns, key)
    named = lambda df: df.withColumn("conv", F.struct(F.col(key).alias("key"))).drop(key)
    reports, digests = named(repair.reports()), named(repair.digests())
    counts = [name for name in repair.reports().columns if name not in (key, "audit")]
    return (named(conversations.select(key).distinct()).join(reports, "conv", "left").join(digests, "conv", "left")
            .select(F.col("conv.key").alias(key), *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
