"""Chat transcripts with repaired roles, rendered for training."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Legal turns: an optional system turn, then user and assistant in turn; the end is after an assistant.
ROLES = ("system", "user", "assistant")
#: The states of the automaton are the roles of the turn before, and the start of a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Costs: to join a turn to the one before, to change a role, to insert an empty turn.
MERGE, RELABEL, INSERT = 1.0, 2.0, 3.0
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant", "ai": "assistant"}
#: Turn numbers of a conversation that one task repairs together.
STRETCH = 256
ENDLESS = float("inf")


def role_number(role: str | None) -> int | None:
    """1 to 3 for a known role or an alias of it in any case, None for any other."""
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) + 1 if name in ROLES else None


def _moves(role: int | None) -> list[tuple[int, int, float, str, tuple[int, ...]]]:
    """Ways to take in a turn: state before, state after, cost, action, roles of empty turns first."""
    found = []
    for before in range(4):
        for now in (SYSTEM, USER, ASSISTANT):
            change = 0.0 if now == role else RELABEL
            action = "keep" if now == role else "relabel"
            if now == before:
                found.append((before, now, change + MERGE, "merge", ()))
            if now in LEGAL[before]:
                found.append((before, now, change, action, ()))
            for between in LEGAL[before]:
                if now in LEGAL[between]:
                    found.append((before, now, change + INSERT, action, (between,)))
    return found


MOVES = {role: _moves(role) for role in (None, SYSTEM, USER, ASSISTANT)}


def transfer(roles: list[int | None]) -> np.ndarray:
    """The least cost of ``roles`` for each state before and after them."""
    cost = np.where(np.eye(4, dtype=bool), 0.0, ENDLESS)
    for role in roles:
        after = np.full((4, 4), ENDLESS)
        for before, now, price, _, _ in MOVES[role]:
            np.minimum(after[:, now], cost[:, before] + price, out=after[:, now])
        cost = after
    return cost


def repair(roles: list[int | None], first: int, last: int) -> list[tuple[int, str, tuple[int, ...]]]:
    """The cheapest way from state ``first`` to ``last``: role, action and inserted roles of each turn."""
    cost, steps = {first: 0.0}, []
    for role in roles:
        best: dict[int, tuple] = {}
        for move in MOVES[role]:
            if move[0] in cost and (move[1] not in best or cost[move[0]] + move[2] < best[move[1]][0]):
                best[move[1]] = (cost[move[0]] + move[2], move)
        cost = {state: b[0] for state, b in best.items()}
        steps.append({state: b[1] for state, b in best.items()})
    path, state = [], last
    for step in reversed(steps):
        before, now, _, action, inserted = step[state]
        path.append((now, action, inserted))
        state = before
    return path[::-1]


def escape(text: str) -> str:
    """Keep a text from containing a role mark: ``<|`` gets a backslash inside, and any there one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def render(turns: list[tuple[int, str]]) -> str:
    return "".join(f"<|{ROLES[role - 1]}|>\n{escape(text)}\n" for role, text in turns)


def _stretch_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [transfer([role_number(t["role"]) for t in turns]).ravel().tolist() for turns in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.float64()))], ["conv_id", "stretch", "costs"]
        )


def _choose_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation, the states between its stretches on the cheapest way through all."""
    for batch in batches:
        rows = []
        for conversation, stretches in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            cost, back = np.array([0.0, ENDLESS, ENDLESS, ENDLESS]), []
            for s in stretches:
                ways = cost[:, None] + np.array(s["costs"]).reshape(4, 4)
                back.append(ways.argmin(axis=0))
                cost = ways.min(axis=0)
            final = cost + np.array([0.0, INSERT * 2, INSERT, 0.0])  # what is missing up to an assistant's turn
            state, total = int(final.argmin()), float(final.min())
            for s, way in zip(reversed(stretches), reversed(back)):
                rows.append((conversation, s["stretch"], int(way[state]), state, s is stretches[-1], total))
                state = int(way[state])
        columns = list(zip(*rows)) or [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.float64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "stretch", "first", "last", "ends", "cost"]
        )


#: A repaired stretch: its turns, the counts of changes, and the cost of the whole conversation.
REPAIRED = "conv_id long, stretch long, turns array<struct<role int, text string>>, merged long, relabelled long, inserted long, cost double"
RENDERED = "conv_id long, rendered string, turns long, merged long, relabelled long, inserted long, cost double"


def _join(*texts: str) -> str:
    return "\n".join(filter(None, texts))


def _repair_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; a first one with role 0 goes on with the last turn of the stretch before."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            roles = [role_number(t["role"]) for t in r["turns"]]
            out: list[list] = []
            counts = dict.fromkeys(("merge", "relabel", "insert"), 0)
            for turn, role, (now, action, inserted) in zip(r["turns"], roles, repair(roles, r["first"], r["last"])):
                text = (turn["text"] or "").strip()
                out.extend([extra, ""] for extra in inserted)
                counts["insert"] += len(inserted)
                counts["relabel"] += now != role
                counts["merge"] += action == "merge"
                if action == "merge" and out:
                    out[-1][1] = _join(out[-1][1], text)
                else:
                    out.append([0 if action == "merge" else now, text])
            if r["ends"] and r["last"] != ASSISTANT:
                missing = (ASSISTANT,) if r["last"] == USER else (USER, ASSISTANT)
                out.extend([role, ""] for role in missing)
                counts["insert"] += len(missing)
            turns = [{"role": role, "text": text} for role, text in out]
            rows.append((r["conv_id"], r["stretch"], turns, *counts.values(), r["cost"]))
        columns = list(zip(*rows)) or [()] * 7
        turn = pa.struct([("role", pa.int32()), ("text", pa.string())])
        kinds = (pa.int64(), pa.int64(), pa.list_(turn), *[pa.int64()] * 3, pa.float64())
        names = ["conv_id", "stretch", "turns", "merged", "relabelled", "inserted", "cost"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _render_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Render conversations, given as their repaired stretches in order."""
    for batch in batches:
        rows = []
        for conversation, stretches in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            turns: list[list] = []
            for turn in (t for s in stretches for t in s["turns"]):
                if turn["role"]:
                    turns.append([turn["role"], turn["text"]])
                else:
                    turns[-1][1] = _join(turns[-1][1], turn["text"])
            counts = [sum(s[c] for s in stretches) for c in ("merged", "relabelled", "inserted")]
            rows.append((conversation, render(turns), len(turns), *counts, stretches[0]["cost"]))
        columns = list(zip(*rows)) or [()] * 7
        kinds = (pa.int64(), pa.string(), *[pa.int64()] * 4, pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in RENDERED.split(", ")])


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair the roles of each conversation at the least cost and render it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A legal conversation is an optional system
    turn, then user and assistant in turn, ending with the assistant. Turns can be merged with the one
    before, relabelled, or preceded by an empty turn; dynamic programming over the automaton of legal turns
    finds the cheapest way. Unknown and null roles have to be relabelled.

    Of equally cheap repairs, the one with the earlier move in ``MOVES`` is taken, from the last turn back.

    Returns a row for each conversation: ``rendered``, the counts of ``turns``, ``merged``, ``relabelled`` and
    ``inserted`` ones, and ``cost``. White space around a turn's text is dropped, and role marks in texts are
    escaped (see ``escape``), so no text can pass for a turn. A long conversation is repaired in stretches of
    ``STRETCH`` turn numbers by many tasks, which share a small table of costs only; the result is the same.
    Exact repeats of a row count once. Turns with equal numbers go by role and text, and a null number comes
    first. Null texts are empty. Rows with a null conversation are one conversation.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text"
    ).distinct()
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("long").alias("stretch")
    parts = rows.groupBy("conv_id", stretch).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    costs = parts.mapInArrow(_stretch_costs, "conv_id long, stretch long, costs array<double>")
    chains = costs.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("stretches"))
    states = chains.mapInArrow(
        _choose_states, "conv_id long, stretch long, first int, last int, ends boolean, cost double"
    ).withColumnRenamed("conv_id", "of").withColumnRenamed("stretch", "at")
    joined = parts.join(states, parts["conv_id"].eqNullSafe(states["of"]) & (parts["stretch"] == states["at"]))
    repaired = joined.select("conv_id", "stretch", "turns", "first", "last", "ends", "cost")
    alone = (F.col("first") == START) & F.col("ends")  # most conversations have one stretch, and need no grouping
    stretches = F.struct("stretch", "turns", "merged", "relabelled", "inserted", "cost")
    short = repaired.where(alone).mapInArrow(_repair_stretch, REPAIRED).select("conv_id", F.array(stretches).alias("stretches"))
    long = repaired.where(~alone).mapInArrow(_repair_stretch, REPAIRED).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(stretches)).alias("stretches")
    )
    return short.unionAll(long).mapInArrow(_render_chats, RENDERED)
