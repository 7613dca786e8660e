"""Conversation repair against every possible list of edits, on conversations made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from issuerscope.llm import conversation_repair
from issuerscope.llm.conversation_repair import Edits, repair_conversations, sorts_before

SCHEMA = "conv_id long, turn long, role string, text string, fault string, copy int"
ROLES, TEXTS = ["user", "assistant", "user", "assistant", "system", None], ["Hi.", "Yes!", "Why?  ", "cut off", "", None, " \n", "Sure"]


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def choices(row, fault):
    """Edits of one row as (cost, letter, line)."""
    yield 2, "D", None
    if fault not in ("blank", "duplicate"):
        extra = 5 * (fault == "truncated")
        yield extra, "K", f"{row[1]}:{row[2]}"
        for role in ("user", "assistant"):
            yield 1 + extra, "R", f"{role}:{row[2]}"


def every_list(rows, found):
    """All lists of edits with at most two insertions in a place."""
    inserted = [tuple((5, "I", f"{role}:") for role in roles) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    steps = [inserted]
    for row, fault in zip(rows, found):
        steps += [[(choice,) for choice in choices(row, fault)], inserted]
    for edits in itertools.product(*steps):
        edits = list(itertools.chain(*edits))
        lines = [line for _, _, line in edits if line is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            yield sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(lines)


def plain_repair(rows):
    rows = sorted([(turn, role or " ", " " if text is None else text) for turn, role, text in rows], key=lambda r: (r[0] is not None, r))
    found, turns = faults(rows), {r[0] for r in rows} - {None}
    cost, audit, lines = min(every_list(rows, found))
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(found.count, ("blank", "duplicate", "truncated")), illegal,
            cost, audit, hashlib.sha256(lines.encode()).hexdigest())


def make(pick, size):
    return [(pick.choice([None, *range(6)]), pick.choice(ROLES), pick.choice(TEXTS)) for _ in range(size)]


def repaired(spark, conversations):
    rows = [(conv_id, *row, "x", 1) for conv_id, rows in conversations.items() for row in rows]
    return {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_repairs_equal_the_best_of_all_lists(spark):
    pick = random.Random(5)
    conversations = {i: make(pick, 1 + i % 3) for i in range(90)}
    conversations[100] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "Yes!")]
    assert repaired(spark, conversations) == {i: plain_repair(rows) for i, rows in conversations.items()}
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_settle_as_they_are_read(spark, monkeypatch):
    pick = random.Random(6)
    rows = [(i, pick.choice(ROLES), f"{pick.choice(['Hi', 'cut'])} {i}{pick.choice(['.', ''])}") for i in range(3000)]
    whole = repaired(spark, {1: rows})[1]
    best = conversation_repair.Repair(1)
    monkeypatch.setattr(conversation_repair, "HELD_ROWS", 7)
    for (turn, role, text), fault in zip(rows, faults([(t, r or " ", x) for t, r, x in rows])):
        best.add(turn, role or " ", text, fault)
        assert max(edits.length for _, edits in best.best.values()) < 300
    assert tuple(best.result().values())[1:] == whole


@pytest.mark.parametrize("prime", [conversation_repair.HASH_PRIME, 3])
def test_lists_sort_by_letters_even_if_hashes_collide(monkeypatch, prime):
    monkeypatch.setattr(conversation_repair, "HASH_PRIME", prime)
    pick = random.Random(8)
    lists = [("", Edits())]
    for _ in range(300):
        letters, edits = pick.choice(lists)
        letter = pick.choice("DK")
        lists.append((letters + letter, Edits(edits, letter)))
    for _ in range(3000):
        (a, x), (b, y) = pick.choice(lists), pick.choice(lists)
        assert sorts_before(x, y) == (a < b)
