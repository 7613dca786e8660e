"""Repair the turn order of conversations by the cheapest list of edits.

A conversation should be an optional system message, then pairs of a user's and
an assistant's message.  Each row is kept (0), given the other role (1) or
deleted (2, the only choice for blank and repeated rows); empty messages may be
inserted (5); keeping a message that breaks off costs 5 more.  Of equally cheap
lists of edits, the one whose letters D, I, K, R sort first is taken.

The search goes through the rows once and holds the best edits for each of four
places in the pattern.  Those lists are linked nodes that share their beginnings.
A node knows ancestors 1, 2, 4, ... steps back and a hash of all letters up to it,
so two lists are compared by searching for the end of their common beginning.
Edits that all remaining lists share are settled: they leave memory, with their
texts, so a conversation of any length is read as a stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE, SENTENCE_ENDS = " \t\n\v\f\r", [".", "!", "?"]
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Places in the pattern: before everything, after the system message, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The message that may follow at each place, and the place after it.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
IN_ORDER = {"su", "ua", "au"}
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
#: Rows, and characters of their texts, after which settled edits are written out.
HELD_ROWS, HELD_CHARS = 4096, 1 << 23

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


class Edits:
    """A list of edits: its last one, and the lists that it extends by 1, 2, 4, ... edits."""

    __slots__ = ("letter", "message", "length", "digest", "back")

    def __init__(self, before: Edits | None = None, letter: str = "", message: str | None = None):
        self.letter, self.message = letter, message
        self.length = before.length + 1 if before else 0
        self.digest = (before.digest * HASH_BASE + ord(letter)) % HASH_PRIME if before else 0
        self.back = [before] if before else []
        while before and len(before.back) >= len(self.back):
            before = before.back[len(self.back) - 1]
            self.back.append(before)

    def cut_to(self, length: int) -> Edits:
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def since(self, start: Edits | None = None) -> list[Edits]:
        """The edits after ``start``, in order."""
        nodes, node = [], self
        while node is not start and node.back:
            nodes.append(node)
            node = node.back[0]
        return nodes[::-1]


def first_difference(a: Edits, b: Edits) -> tuple[Edits, Edits]:
    """Of two lists of one length with different hashes, the edits after their common beginning."""
    while True:
        step = next((i for i in reversed(range(len(a.back))) if a.back[i].digest != b.back[i].digest), None)
        if step is None:
            return a, b
        a, b = a.back[step], b.back[step]


def equal_letters(a: Edits, b: Edits) -> bool:
    """Whether two lists of one length have the same letters, read up to the edit that they share."""
    while a is not b and a.letter == b.letter:
        a, b = a.back[0], b.back[0]
    return a is b


def sorts_before(a: Edits, b: Edits) -> bool:
    """Whether the letters of ``a`` sort before those of ``b``."""
    length = min(a.length, b.length)
    x, y = a.cut_to(length), b.cut_to(length)
    if x.digest == y.digest:
        if equal_letters(x, y):
            return a.length < b.length
    else:
        x, y = first_difference(x, y)
        if x.letter != y.letter and equal_letters(x.back[0], y.back[0]):
            return x.letter < y.letter
    # Two different beginnings have one hash: compare letter by letter.
    return [node.letter for node in a.since()] < [node.letter for node in b.since()]


@dataclass
class Repair:
    """The state of one conversation's search, row by row."""

    conv_id: int
    best: dict = field(default_factory=lambda: {START: (0, Edits())})
    audit: list = field(default_factory=list)
    digest: object = field(default_factory=hashlib.sha256)
    any_message: bool = False
    held: int = 0
    chars: int = 0
    rows: int = 0
    initial: str | None = None
    turns: list = field(default_factory=lambda: [None, None, 0])
    counts: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))

    @staticmethod
    def offer(places: dict, place: int, cost: int, before: Edits, letter: str, message: str | None) -> None:
        known = places.get(place)
        if known is None or cost <= known[0]:
            edits = Edits(before, letter, message)
            if known is None or cost < known[0] or sorts_before(edits, known[1]):
                places[place] = cost, edits

    def insert(self) -> None:
        """Insert up to two messages after the edits so far; more never pay."""
        for _ in range(2):
            for place, (cost, edits) in list(self.best.items()):
                role, after = NEXT[place]
                self.offer(self.best, after, cost + INSERT, edits, "I", f"{role}:")

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        low, high, distinct = self.turns
        if turn is not None and turn != high:
            self.turns = [turn if low is None else low, turn, distinct + 1]
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + role[:1] not in IN_ORDER:
            self.counts["illegal"] += 1
        self.initial = role[:1]
        self.insert()
        places: dict = {}
        extra = TRUNCATED if fault == "truncated" else 0
        for place, (cost, edits) in self.best.items():
            self.offer(places, place, cost + DELETE, edits, "D", None)
            if fault in ("blank", "duplicate"):
                continue
            wanted, after = NEXT[place]
            if role[:1] == wanted[0]:
                self.offer(places, after, cost + extra, edits, "K", f"{role}:{text}")
            else:
                self.offer(places, after, cost + extra + REROLE, edits, "R", f"{wanted}:{text}")
            if place == START and role[:1] == "s":
                self.offer(places, SYSTEM, cost + extra, edits, "K", f"{role}:{text}")
        # What can follow an empty start or a lone system message can follow an assistant's as
        # well, at most a deleted system message dearer, so much dearer beginnings never win.
        done = places.get(ASSISTANT, (float("inf"),))[0]
        for place, margin in ((START, DELETE), (SYSTEM, 0)):
            if place in places and places[place][0] > done + margin:
                del places[place]
        self.best = places
        self.held, self.chars, self.rows = self.held + 1, self.chars + len(text), self.rows + 1
        if self.held >= HELD_ROWS or self.chars >= HELD_CHARS:
            self.settle()

    def settle(self) -> None:
        """Write out the edits that all lists share, and start the lists anew after them."""
        lists = [edits for _, edits in self.best.values()]
        shared = lists[0]
        for edits in lists[1:]:
            length = min(shared.length, edits.length)
            shared, other = shared.cut_to(length), edits.cut_to(length)
            while shared is not other:
                shared, other = shared.back[0], other.back[0]
        self.write(shared.since())
        copies: dict = {id(shared): Edits()}
        for place, (cost, edits) in self.best.items():
            copy = copies[id(shared)]
            for node in edits.since(shared):
                copy = copies.setdefault(id(node), Edits(copy, node.letter, node.message))
            self.best[place] = cost, copy
        self.held = self.chars = 0

    def write(self, edits: list[Edits]) -> None:
        self.audit.append("".join(node.letter for node in edits))
        for node in edits:
            if node.message is not None:
                self.digest.update(("\n" * self.any_message + node.message).encode())
                self.any_message = True

    def result(self) -> dict:
        self.insert()
        ends = {place: self.best[place] for place in (ASSISTANT, START) if place in self.best}
        cost, edits = ends.pop(ASSISTANT)
        for other, start in ends.values():
            if other < cost or other == cost and sorts_before(start, edits):
                cost, edits = other, start
        self.write(edits.since())
        low, high, distinct = self.turns
        return {"conv_id": self.conv_id, "gaps": 0 if low is None else high - low + 1 - distinct, **self.counts,
                "cost": cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of a sorted partition, one after the other."""
    current, names = None, [part.split()[0] for part in RESULT.split(", ")]
    types = [pa.string() if name in ("audit", "repaired_sha256") else pa.int64() for name in names]
    schema = pa.schema(list(zip(names, types)))
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                done += [current.result()] if current else []
                current = Repair(conv_id)
            current.add(*row)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.result()], schema)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``rows(conv_id, turn, role, text)``.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` and ``truncated``
    count rows by their first fault, ``illegal`` neighbours whose roles don't follow
    each other.  ``audit`` has a letter for each edit, ``cost`` is their price, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    Rows go by turn, null first, and within a turn by role and text.  A null role
    or text counts as one space.  An empty table gives no rows.  Other columns of
    ``rows`` are ignored.

    Rows are shuffled once.  A digest needs its lines in order, so one task reads a
    whole conversation, but holds only the part that is not settled yet.
    """
    rows = rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~last.isin(SENTENCE_ENDS), "truncated"))
    return (rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy").mapInArrow(repaired, RESULT))
