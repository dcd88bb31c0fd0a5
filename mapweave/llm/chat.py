"""Repair of speaker roles in conversations, and their chat markup.

A legal conversation is an optional system turn, then user and assistant turns in alternation. For
each turn a small automaton allows it to be kept, merged into the turn before it, relabelled, or
preceded by an empty turn, each at a cost. The cheapest repair is found by dynamic programming over
the automaton's states. Costs between states compose like matrices, so a conversation of any length
is handled in blocks: each block's cost matrix is found on its own, the small matrices are chained,
and each block is then repaired from the state in which the cheapest repair enters it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapweave.sources.tables import read_table

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = (None, "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
"""The turns that may follow each state."""

ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
MERGE, RELABEL, INSERT, UNKNOWN = 2, 3, 4, 1
"""Costs; a turn without a known role pays UNKNOWN when it takes one."""


def _choices(role: str | None) -> list[tuple[int, int, int, str, int | None]]:
    """Ways to place a turn: ``(state before, state after, cost, action, inserted turn)``."""
    own = ROLES.index(role) if role in ROLES[1:] else None
    found = []
    for state, legal in NEXT.items():
        for new in legal:
            cost = 0 if new == own else RELABEL if own else UNKNOWN
            if new in (own, USER, ASSISTANT):  # no turn becomes a system turn
                found.append((state, new, cost, "keep" if new == own else "relabel", None))
            if own in NEXT[new]:
                found.append((state, own, INSERT, "keep", new))
        if state != START and own in (state, None):
            found.append((state, state, MERGE, "merge", None))
    return found


CHOICES = {role: _choices(role) for role in ROLES}


def _costs(roles: list[str | None]) -> tuple[np.ndarray, list[dict]]:
    """Cheapest cost from each state before the turns to each state after them, and the way back."""
    costs = np.where(np.eye(len(ROLES), dtype=bool), 0.0, np.inf)
    back = []
    for role in roles:
        new, came = np.full_like(costs, np.inf), {}
        for before, after, cost, action, inserted in CHOICES[role]:
            for first in range(len(ROLES)):
                if costs[first, before] + cost < new[first, after]:
                    new[first, after] = costs[first, before] + cost
                    came[first, after] = (before, action, inserted)
        costs = new
        back.append(came)
    return costs, back


def block_costs(roles: pd.Series) -> pd.Series:
    """The flattened cost matrix of each block of turns."""
    return pd.Series([_costs(list(own))[0].ravel().tolist() for own in roles])


def block_states(costs: pd.Series) -> pd.Series:
    """States in which the cheapest repair of a conversation enters and leaves each of its blocks."""
    found = []
    for blocks in costs:
        matrices = [np.reshape(np.asarray(block, float), (len(ROLES), -1)) for block in blocks]
        rest = [np.zeros(len(ROLES))]
        for matrix in reversed(matrices):
            rest.append((matrix + rest[-1]).min(axis=1))
        state, own = START, []
        for matrix, after in zip(matrices, rest[-2::-1]):
            entry, state = state, int((matrix[state] + after).argmin())
            own.append({"entry": entry, "exit": state})
        found.append(own)
    return pd.Series(found)


def block_steps(roles: pd.Series, entries: pd.Series, exits: pd.Series) -> pd.Series:
    """What the cheapest repair does with each turn of a block, given the states at its ends."""
    found = []
    for own, entry, state in zip(roles, entries, exits):
        steps = []
        for came in reversed(_costs(list(own))[1]):
            before, action, extra = came[entry, state]
            steps.append({"repaired_role": ROLES[state], "action": action, "inserted_role": ROLES[extra or START]})
            state = before
        found.append(steps[::-1])
    return pd.Series(found)


def repair_turns(conversations: DataFrame, block_turns: int = 4096) -> DataFrame:
    """Repair the roles of every conversation and render its turns as chat markup.

    One row for each input row: its ``conv_id``, ``turn``, ``role`` and ``text``, the
    ``repaired_role``, the ``action`` taken (keep, merge or relabel), the role of an empty turn put
    before it (``inserted_role``), its ``position`` and the ``rendered`` markup. Joined by position,
    the rendered parts of a conversation are its training text; a merged turn continues the one
    before it. Role names are compared in lower case without blanks, and usual aliases are
    understood; others count as unknown. Turns with equal numbers are ordered by role and text,
    those without a number come last. A null text is empty. Rows without a conversation id form one
    conversation. A block holds the turns whose numbers lie in the same ``block_turns``; other
    columns are left out.
    """
    costs_of = F.pandas_udf(block_costs, "array<double>")
    states_of = F.pandas_udf(block_states, "array<struct<entry: int, exit: int>>")
    steps_of = F.pandas_udf(
        block_steps, "array<struct<repaired_role: string, action: string, inserted_role: string>>")
    name = F.lower(F.trim("role"))
    role = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair]), name), name)
    turn = F.col("turn").cast("long")
    rows = conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-2**63)).alias("conversation"),
        F.coalesce(F.floor(turn / block_turns), F.lit(2**62)).alias("block"),
        F.struct(turn.alias("turn"), F.when(role.isin(*ROLES[1:]), role).alias("known"),
                 F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).alias("own"))
    blocks = (rows.groupBy("conversation", "block").agg(F.array_sort(F.collect_list("own")).alias("turns"))
              .withColumn("known", F.col("turns.known")))
    states = (blocks.select("conversation", "block", costs_of("known").alias("costs"))
              .groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("block", "costs"))).alias("blocks"))
              .select("conversation", F.explode(F.arrays_zip(F.col("blocks.block").alias("block"),
                                                             states_of("blocks.costs").alias("state"))).alias("at"))
              .select("conversation", "at.block", "at.state.entry", "at.state.exit"))
    repaired = (blocks.join(states, ["conversation", "block"])
                .withColumn("steps", steps_of("known", "entry", "exit"))
                .select("conversation", "block", F.posexplode(F.arrays_zip("turns", "steps"))))
    step = F.col("col.steps")
    mark = F.when(step["action"] == "merge", "").otherwise(F.concat(F.lit("<|"), step["repaired_role"], F.lit("|>\n")))
    empty = F.concat(F.lit("<|"), step["inserted_role"], F.lit("|>\n\n"))
    text = F.col("col.turns.text")
    return repaired.select(
        F.when(F.col("conversation") != -2**63, F.col("conversation")).alias("conv_id"), "col.turns.turn",
        "col.turns.role", "col.turns.text", "col.steps.repaired_role", "col.steps.action", "col.steps.inserted_role",
        F.struct("block", F.col("pos").alias("place")).alias("position"),
        F.concat(F.coalesce(empty, F.lit("")), mark, F.coalesce(text, F.lit("")), F.lit("\n")).alias("rendered"))


def formatted_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation's turns with legal roles and chat markup."""
    return repair_turns(read_table(spark, base, "conversations"))
