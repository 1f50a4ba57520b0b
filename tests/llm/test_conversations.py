"""Repaired conversations against a search through all edits.  All turns are made up for the test."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from voltspan.llm import conversations
from voltspan.llm.conversations import apply_edits, repair_conversations

ROLES = {"user": "u", "assistant": "a"}


def _cheapest(rows):
    """(cost, edits, repaired turns) of the best of all edits with up to two inserted turns in each place."""
    seen, options = set(), []
    for role, text in rows:
        blank, again = not text.strip(" \t\n"), (role, text) in seen
        seen.add((role, text))
        more = 0 if re.search(r"[.!?]\s*$", text) else 3
        options.append([(4, "D", None)] if blank or again else [
            (4, "D", None), (more, "K", (role, text)), *((3 + more, "R", (new, text)) for new in ROLES)])
    inserts = [(3 * len(new), "I" * len(new), [(role, "") for role in new])
               for n in range(3) for new in itertools.product(ROLES, repeat=n)]
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost = sum(e[0] for e in edits) + sum(a[0] for a in added)
            if best and cost > best[0]:
                continue
            audit = "".join(a[1] + e[1] for a, e in zip(added, edits)) + added[-1][1]
            turns = [t for a, e in zip(added, [*edits, (0, "", None)]) for t in [*a[2], *([e[2]] if e[2] else [])]]
            if re.fullmatch("(s?(ua)+)?", "".join(t[0][:1] for t in turns)) and (not best or (cost, audit) < best[:2]):
                best = cost, audit, turns
    return best


def _repair(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
    edits, found = repair_conversations(turns)
    applied = defaultdict(list)
    for row in sorted(apply_edits(turns, edits).collect(), key=lambda r: (r.place, r.step)):
        applied[row.conv_id].append(row)
    return applied, {row.conv_id: row for row in found.collect()}


@pytest.mark.parametrize("block_bits", [10, 1])
def test_edits_equal_a_search_through_all(spark, monkeypatch, block_bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", block_bits)
    draw = random.Random(block_bits)
    texts = ["Yes.", "No!", "cut off", " ", "", "Hm?\n", "Same."]
    made = {i: [(draw.choice(["system", "user", "assistant", "tool"]), draw.choice(texts)) for _ in range(i % 4)]
            for i in range(60)}
    applied, found = _repair(spark, [(i, t, *row, "clash") for i, turns in made.items() for t, row in enumerate(turns)])
    for i, turns in made.items():
        if turns:
            cost, audit, repaired = _cheapest(turns)
            assert (found[i].cost, "".join(r.edit for r in applied[i])) == (cost, audit), turns
            assert [(r.role, r.text) for r in applied[i] if r.edit != "D"] == repaired
            pairs = zip(turns, turns[1:])
            assert found[i].illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in pairs)


def test_faults_gaps_and_odd_rows(spark):
    rows = [(1, 5, "user", "Hi.", ""), (1, 5, "user", "Hi.", ""), (1, 9, "assistant", "Ok", ""), (1, None, "system", "Be kind.", ""),
            (2, None, None, None, ""), (2, None, "user", "?", "")]
    applied, found = _repair(spark, rows)
    assert found[1][1:] == (3, 0, 1, 1, 1, 7) and "".join(r.edit for r in applied[1]) == "KKDK"
    assert found[2][1:6] == (0, 1, 0, 0, 1)
    assert _repair(spark, []) == ({}, {})


def test_long_conversations_span_blocks(spark):
    roles = ["user", "assistant"]
    rows = [(7, t, roles[t % 2], f"Turn {t}.", "") for t in range(5000) if t != 2501]
    applied, found = _repair(spark, rows)
    assert (found[7].cost, found[7].gaps, found[7].illegal) == (3, 1, 1)
    assert len(applied[7]) == 5000 and [r.edit for r in applied[7]].count("I") == 1
