"""Mends the structure of chats: who speaks when, and turns that are blank, repeated or cut off.

A sound chat is an optional system turn followed by pairs of user and assistant turns. The cheapest edits that make
a chat sound are a shortest path through a lattice: rows read so far, and who spoke last. Two searches start
from both ends and meet; among equally cheap edits the ones whose letters come first in the alphabet are taken.

The searches see a few letters per row. Texts are fetched for the rows that stay, and read in
order by whoever needs them, so no task holds the texts of a chat.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.sources.store import cut_lineage

BLANKS = "\t\n\x0b\f\r "
SPEAKERS = {"u": "user", "a": "assistant"}
#: Who may speak after whom, by initial; the start, and the end of a sound chat, is "" or "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
PLAN = ("conv_id long, step int, edit string, role string, text_key string, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string")
FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
MOST_CACHED = 64


@dataclass(eq=False, slots=True)
class Path:
    """Edits from one end of the lattice to a node, linked so that paths share what they have in common."""

    letter: str
    rest: Path | None
    length: int
    cost: int

    def letters(self) -> Iterator[str]:
        step = self
        while step.rest:
            yield step.letter
            step = step.rest


def _comes_first(a: Path, b: Path, is_forward: bool) -> bool:
    """Whether the letters of path a, in the order of the chat, come before those of b. Both lead to the same node at the same cost."""
    if not is_forward:  # the newest letter is the first
        while a is not b and a.letter == b.letter:
            a, b = a.rest, b.rest
        return a is not b and a.letter < b.letter
    first = ("", "")
    while a is not b:
        one, other = a.length >= b.length, b.length >= a.length
        if one and other:
            first = (a.letter, b.letter) if a.letter != b.letter else first
        a, b = a.rest if one else a, b.rest if other else b
    return first[0] < first[1]


def _moves(before: str, row: str | None) -> Iterator[tuple[str, int, str]]:
    """Edits after speaker `before`: letter, cost and who spoke last then. No row: what can be inserted.

    A row is its role's initial and its fault: "-" has to go, "~" is cut off, "." is fine.
    """
    speaker = NEXT[before][-1]
    if row is None:
        yield "I", INSERT, speaker
        return
    yield "D", DELETE, before
    initial, fault = row[:-1], row[-1]
    if fault != "-":
        extra = CUT_OFF if fault == "~" else 0
        if initial and initial in NEXT[before]:
            yield "K", extra, initial
        yield "R", REROLE + extra, speaker


class Search:
    """Dijkstra's search from one end. Of equally cheap nodes the nearer one is settled first, since keeping a row is free."""

    def __init__(self, rows: list[str], is_forward: bool):
        self.rows, self.is_forward = rows, is_forward
        self.paths, self.settled, self.heap = {}, set(), []
        for last in ("",) if is_forward else ENDS:
            self._offer((0 if is_forward else len(rows), last), Path("", None, 0, 0))

    def _offer(self, node: tuple[int, str], path: Path) -> None:
        known = self.paths.get(node)
        if known is None or path.cost < known.cost or path.cost == known.cost and node not in self.settled and _comes_first(path, known, self.is_forward):
            self.paths[node] = path
            if known is None or path.cost < known.cost:
                heapq.heappush(self.heap, (path.cost, node[0] if self.is_forward else -node[0], node))

    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> tuple[int, str]:
        """Settle the next node and offer its neighbours their paths through it."""
        node = heapq.heappop(self.heap)[2]
        self.settled.add(node)
        at, last = node
        path, step = self.paths[node], 1 if self.is_forward else -1
        row = (self.rows[at] if at < len(self.rows) else None) if self.is_forward else (self.rows[at - 1] if at else None)
        for there, what in ((at, None), (at + step, row)):
            if there != at and what is None:
                continue
            for before in (last,) if self.is_forward else NEXT:
                for letter, cost, after in _moves(before, what):
                    if self.is_forward or after == last:
                        self._offer((there, after if self.is_forward else before), Path(letter, path, path.length + 1, path.cost + cost))
        return node


def cheapest_edits(rows: list[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a chat sound; `rows` as for `_moves`."""
    ahead, back = Search(rows, True), Search(rows, False)
    best = float("inf")
    while ahead.least() + back.least() <= best and min(ahead.least(), back.least()) < float("inf"):
        one, other = (ahead, back) if ahead.least() <= back.least() else (back, ahead)
        node = one.settle()
        if node in other.paths:
            best = min(best, one.paths[node].cost + other.paths[node].cost)
    crossings = [n for n, p in ahead.paths.items() if n in back.paths and p.cost + back.paths[n].cost == best]
    # A path that is known to both searches at several nodes is looked at where it is first.
    inner = {(id(ahead.paths[n]), id(back.paths[n].rest)) for n in crossings}
    found = (n for n in crossings if (id(ahead.paths[n].rest), id(back.paths[n])) not in inner)
    return int(best), min("".join(ahead.paths[n].letters())[::-1] + "".join(back.paths[n].letters()) for n in found)


@lru_cache(maxsize=1 << 14)
def _cached_edits(rows: tuple[str, ...]) -> tuple[int, str]:
    return cheapest_edits(list(rows))


def _plan(conv_id: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """One line per row of the mended chat, after a first one with the figures of the chat."""
    turns, seen, shape, keys, roles = set(), set(), [], [], []
    faults = {"-": 0, "+": 0, "~": 0, ".": 0}
    for _, turn, role, key, last in rows:
        if turn is not None:
            turns.add(turn)
        fault = "-" if not last else "+" if (role, key) in seen else "." if last in ".!?" else "~"
        seen.add((role, key))
        faults[fault] += 1
        shape.append(role[:1] + fault.replace("+", "-"))
        keys.append(key)
        roles.append(role)
    illegal = sum(a[:-1] + b[:-1] not in ("su", "ua", "au") for a, b in zip(shape, shape[1:]))
    cost, audit = _cached_edits(tuple(shape)) if len(shape) <= MOST_CACHED else cheapest_edits(shape)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    yield conv_id, 0, None, None, None, gaps, faults["-"], faults["+"], faults["~"], illegal, cost, audit
    at, step, last = 0, 0, ""
    for letter in audit:
        if letter != "D":
            role = roles[at] if letter == "K" else SPEAKERS[NEXT[last][-1]]
            last, step = role[:1], step + 1
            yield conv_id, step, letter, role, None if letter == "I" else keys[at], *[None] * 7
        at += letter != "I"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _plans(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        for line in _plan(conv_id, rows):
            held.append(line)
            if len(held) == 10_000:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


@dataclass
class Repair:
    """`figures`: a row per chat with gaps, faults, cost and edits. `rows`: the mended chats by conv_id and step, with each row's edit."""

    figures: DataFrame
    rows: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find the faults of each chat and mend it by the cheapest edits.

    `conversations` has conv_id, turn, role and text; other columns don't matter. Rows are taken by turn, nulls first, and equal turns by
    role and content. A null role or text counts as empty, a null conv_id as a chat of its own. Faults, the first of which counts: blank (no
    character but blanks), duplicate (role and text seen earlier), truncated (doesn't end in one of .!?). Edits: Keep (free), Rerole to the speaker
    whose turn it is (1), Delete (2; blank and duplicate rows have to go), Insert an empty turn (5); keeping a truncated row costs 5 more.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.sha2("text", 256))
    brief = rows.select("conv_id", "turn", "role", "text_key", F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("last"))
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string()), ("text_key", pa.string()),
                        *[(c, pa.int64()) for c in FIGURES], ("audit", pa.string())])
    plan = cut_lineage(brief.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text_key")
                       .mapInArrow(lambda batches: _plans(batches, schema), PLAN))
    # Rows that stay differ in role or text, so these find the text again.
    stay = plan.where("step > 0").select("conv_id", "step", "edit", F.col("role").alias("new_role"), "text_key")
    texts = rows.select("conv_id", "text_key", "text").dropDuplicates(["conv_id", "text_key"])
    same = stay["conv_id"].eqNullSafe(texts["conv_id"]) & (stay["text_key"] == texts["text_key"])
    mended = stay.join(texts, same, "left").select(stay["conv_id"], "step", "edit", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(plan.where("step = 0").select("conv_id", *FIGURES, "audit"), mended)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, digests = [], []
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        digest = hashlib.sha256()
        for _, step, role, text in rows:
            digest.update(f"{chr(10) if step > 1 else ''}{role}:{text}".encode())
        ids.append(conv_id)
        digests.append(digest.hexdigest())
    yield pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})


def chat_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of each chat's lines `role:text`, by step. Texts pass through one after the other."""
    lines = rows.select("conv_id", "step", "role", "text")
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(_digests, "conv_id long, repaired_sha256 string")
