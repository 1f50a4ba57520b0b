"""Repair the turns of damaged conversations with the cheapest edits.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in alternation that end with the assistant.  Keeping a turn is
free, giving it the role of a user or an assistant costs 3, deleting it 4, and
inserting an empty turn 3.  Blank turns and repeated ones must go; a truncated
turn that stays costs 3 more.

The cheapest edits are the lightest derivation of a weighted hypergraph: an item
says that the turns from some point on can be completed from a state, and each
edit deduces the item before it.  The agenda releases items by cost, then turns
covered, then edits.  Every deduction adds to one of the first two, so a released
item is final (Knuth's superior functions), and of equally cheap edits the first in
ASCII order win.

No task holds a whole conversation.  Turns are sorted by short keys and solved in
blocks of a thousand, for every state at both ends.  Every derivation of a block
has one letter for each turn, so none begins another, and joining the best of each
block gives the best of all.  Texts are met again only where edits are applied.

Defined results: turns are ordered by number, missing numbers first, and turns of
one number by role and digest of the text, so copies stay together; a null text or
role counts as an empty one; roles are told apart by their first letters; other
columns are left out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.session import materialize

BLOCK_BITS = 10
#: The states: nothing yet, after a system turn, after a user, after an assistant.
STATES = range(4)
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEW = {0: 2, 1: 2, 2: 3, 3: 2}
NEW_ROLE = {2: "user", 3: "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What completes a conversation from each state.
ENDINGS = {0: (0, ""), 1: (2 * INSERT, "II"), 2: (INSERT, "I"), 3: (0, "")}
SOUND_PAIRS = ("su", "ua", "au")
TURN = ["conv_id", "turn", "role", "text_key"]


def _keyed(turns: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.unhex(F.sha2(text, 256)).alias("text_key"), text.alias("text"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns without their texts, with ``place`` in the order of all and ``fault``.

    The fault is the first of ``b`` (blank), ``d`` (seen earlier in the conversation) and ``t``
    (truncated), or a dot.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text_key"]
    keys = _keyed(turns).select(
        *TURN, (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    placed = materialize(turns.sparkSession, keys.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "turn-order")
    first = placed.groupBy("conv_id", "role", "text_key").agg(F.min("place").alias("place")).select(
        "place", F.lit(True).alias("first"))
    return placed.join(first, "place", "left").withColumn(
        "fault", F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("truncated"), "t")
        .otherwise(".")).select(*TURN, "place", "fault")


def deductions(initial: str, fault: str) -> list[tuple[int, int, str, int]]:
    """(state before, state after, letter, cost) of every edit of one turn."""
    edits = [(state, state, "D", DELETE) for state in STATES]
    if fault not in "bd":
        more = TRUNCATED if fault == "t" else 0
        edits += [(before, after, "K", more) for before, after in KEPT.get(initial, {}).items()]
        edits += [(before, after, "R", RELABEL + more) for before, after in NEW.items()]
    return edits


def lightest_derivations(initials: str, faults: str, goal: int) -> dict[int, tuple[int, str]]:
    """(cost, edits) from each state before all turns to the state ``goal`` after them."""
    rows = [deductions(*row) for row in zip(initials, faults)]
    agenda, final = [(0, 0, "", goal)], {}
    while agenda:
        cost, covered, edits, state = heapq.heappop(agenda)
        if (covered, state) in final:
            continue
        final[covered, state] = cost, edits
        if covered:  # turns inserted after the last one belong to what follows
            for before, after in NEW.items():
                if after == state:
                    heapq.heappush(agenda, (cost + INSERT, covered, "I" + edits, before))
        if covered < len(rows):
            for before, after, letter, price in rows[-covered - 1]:
                if after == state:
                    heapq.heappush(agenda, (cost + price, covered + 1, letter + edits, before))
    return {state: found for (covered, state), found in final.items() if covered == len(rows)}


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs, ranks and edits from each state (row) to each state (column); a cost of -1 means impossible."""
    known = {}
    for batch in batches:
        found = []
        for key in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
            if key not in known:
                by_goal = [lightest_derivations(*key, goal) for goal in STATES]
                cells = [by_goal[goal].get(state, (-1, "")) for state in STATES for goal in STATES]
                rank = {edits: i for i, edits in enumerate(sorted({edits for _, edits in cells}))}
                if len(known) > 20_000:
                    known.clear()
                known[key] = ([cost for cost, _ in cells], [rank[edits] for _, edits in cells], [edits for _, edits in cells])
            found.append(known[key])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                (pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.string()))))],
            [*batch.schema.names, "costs", "ranks", "edits"])


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states between the blocks of each conversation that make it cheapest as a whole."""
    for batch in batches:
        out = []
        for blocks in batch.column(0).to_pylist():
            rest, choices = {state: cost for state, (cost, _) in ENDINGS.items()}, []
            for block in reversed(blocks):
                best = {}
                for state in STATES:
                    cells = range(4 * state, 4 * state + 4)
                    best[state] = min((block["costs"][c] + rest[c % 4], block["ranks"][c], c) for c in cells
                                      if block["costs"][c] >= 0)
                choices.append(best)
                rest = {state: found[0] for state, found in best.items()}
            state = 0
            for i, (block, best) in enumerate(zip(blocks, reversed(choices))):
                cell = best[state][2]
                joint = i > 0 and blocks[i - 1]["end"] + block["start"] not in SOUND_PAIRS
                out.append((block["first"], cell, 0 if i else rest[0], int(joint),
                            ENDINGS[cell % 4][1] if i == len(blocks) - 1 else ""))
                state = cell % 4
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(
            (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()))], ["first", "cell", "cost", "joint", "ending"])


def _list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit, in order of ``place`` and ``step``; inserted turns come with the next turn's place."""
    for batch in batches:
        rows, places, steps, edits, roles = [], [], [], [], []
        columns = (batch.column(name).to_pylist() for name in ("first", "initials", "cell", "edits", "ending"))
        at = 0
        for first, initials, cell, letters, ending in zip(*columns):
            state, turn = cell // 4, 0
            for step, letter in enumerate(letters + ending):
                if letter == "K":
                    state = KEPT[initials[turn]][state]
                elif letter != "D":
                    state = NEW[state]
                rows.append(None if letter == "I" else at + turn)
                places.append(first + turn)
                steps.append(step)
                edits.append(letter)
                roles.append(NEW_ROLE[state] if letter in "IR" else None)
                turn += letter != "I"
            at += len(initials)
        owner = pa.array([i for i, n in enumerate(map(len, map("".join, zip(
            batch.column("edits").to_pylist(), batch.column("ending").to_pylist())))) for _ in range(n)], pa.int64())
        turns = batch.column("turns").flatten()
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(owner), pa.array(places, pa.int64()), pa.array(steps, pa.int32()),
             pa.array(edits, pa.string()), pa.array(roles, pa.string()),
             *(turns.field(name).take(pa.array(rows, pa.int64())) for name in ("turn", "role", "text_key"))],
            ["conv_id", "place", "step", "edit", "new_role", "turn", "role", "text_key"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of every turn, and what was found in every conversation.

    The edits are ``conv_id, place, step, edit, new_role, turn, role, text_key``, where ``edit`` is K, R,
    D or I (keep, relabel, delete, insert).  The findings are ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost``: turn numbers missing in between, turns with each fault, neighbours whose roles may not
    follow each other, and the cost of the edits.
    """
    spark = turns.sparkSession
    ordered = ordered_turns(turns)
    letters = lambda turn: F.array_join(F.transform("turns", turn), "")
    initial = lambda turn: F.when(turn["role"].substr(1, 1).isin(*KEPT), turn["role"].substr(1, 1)).otherwise("?")
    blocks = ordered.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "turn", "role", "text_key", "fault"))).alias("turns")).select(
        "conv_id", "turns", F.col("turns")[0]["place"].alias("first"), letters(initial).alias("initials"),
        letters(lambda turn: turn["fault"]).alias("faults"))
    kind = lambda name: blocks.schema[name].dataType.simpleString()
    solved = materialize(spark, blocks.mapInArrow(
        _solve_blocks, ", ".join(f"{name} {kind(name)}" for name in blocks.columns)
        + ", costs array<long>, ranks array<int>, edits array<string>"), "turn-blocks")
    routes = materialize(spark, solved.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "first", "costs", "ranks", F.left("initials", F.lit(1)).alias("start"), F.right("initials", F.lit(1)).alias("end")))).alias(
            "blocks")).select("blocks").mapInArrow(
                _join_blocks, "first long, cell int, cost long, joint long, ending string"), "turn-routes")
    chosen = solved.join(routes, "first").withColumn("edits", F.col("edits")[F.col("cell")])
    fields = {f.name: f.dataType.simpleString() for f in ordered.schema}
    edits = chosen.select("conv_id", "first", "turns", "initials", "cell", "edits", "ending").mapInArrow(
        _list_edits, f"conv_id {fields['conv_id']}, place long, step int, edit string, new_role string, "
                     f"turn {fields['turn']}, role string, text_key binary")

    count = lambda fault: F.sum(F.regexp_count("faults", F.lit(fault))).cast("long")
    pair = F.transform(F.sequence(F.lit(1), F.length("initials") - 1), lambda i: F.substring("initials", i, F.lit(2)))
    inside = F.when(F.length("initials") > 1, F.size(F.filter(pair, lambda p: ~p.isin(*SOUND_PAIRS)))).otherwise(0)
    found = chosen.groupBy("conv_id").agg(
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.sum(inside + F.col("joint")).cast("long").alias("illegal"), F.sum("cost").alias("cost"))
    numbers = ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(F.coalesce(
        F.max("turn").cast("long") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    return edits, numbers.withColumnRenamed("conv_id", "id").join(
        found, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, step, edit, turn, role, text`` of all edits of :func:`repair_conversations`.

    Deleted turns are listed without role and text.  In order of ``place`` and ``step``, the others are
    the repaired conversation.
    """
    texts = _keyed(turns).dropDuplicates(TURN).alias("t")
    stays = F.col("e.edit").isin("K", "R")
    same = [F.col(f"e.{name}").eqNullSafe(F.col(f"t.{name}")) for name in TURN]
    joined = edits.alias("e").join(texts, [stays, *same], "left")
    return joined.select(
        "e.conv_id", "e.place", "e.step", "e.edit", "e.turn",
        F.when(F.col("e.edit") != "D", F.coalesce("e.new_role", "e.role")).alias("role"),
        F.when(F.col("e.edit") == "I", "").otherwise(F.col("t.text")).alias("text"))


__all__ = ["apply_edits", "lightest_derivations", "ordered_turns", "repair_conversations"]
