"""Repaired conversations against a search through all repairs."""

import itertools
import random

from pyspark.sql import functions as F

from mapweave.llm.chat import INSERT, MERGE, NEXT, RELABEL, ROLES, START, SYSTEM, UNKNOWN, repair_turns

TURNS = "conv_id long, turn int, role string, text string"


def cheapest(roles):
    """The least cost of a legal conversation, by trying every way to place every turn."""
    best = {START: 0}
    for role in roles:
        after = {}
        for state, cost in best.items():
            ways = [(state, MERGE)] if state != START and role in (None, ROLES[state]) else []
            for new in NEXT[state]:
                if ROLES[new] == role:
                    ways.append((new, 0))
                elif new != SYSTEM:
                    ways.append((new, RELABEL if role else UNKNOWN))
                ways += [(then, INSERT) for then in NEXT[new] if ROLES[then] == role]
            for new, more in ways:
                after[new] = min(after.get(new, 10**9), cost + more)
        best = after
    return min(best.values())


def cost_and_roles(rows):
    cost, spoken = 0, []
    for row in rows:
        if row["inserted_role"]:
            cost, spoken = cost + INSERT, [*spoken, row["inserted_role"]]
        if row["action"] == "merge":
            cost += MERGE
            assert spoken[-1] == row["repaired_role"]
        else:
            spoken.append(row["repaired_role"])
            cost += (RELABEL if row["role"] in ROLES[1:] else UNKNOWN) * (row["action"] == "relabel")
    return cost, spoken


def test_repairs_are_legal_and_cheapest(spark):
    draw = random.Random(1)
    some = ["system", "user", "assistant", "narrator"]
    talks = [*itertools.product(some, repeat=3), *(tuple(draw.choices(some, k=draw.randrange(1, 30))) for _ in range(60))]
    # Made-up turns for the test.
    rows = [(i, turn, role, f"t{turn}") for i, talk in enumerate(talks) for turn, role in enumerate(talk)]
    whole = repair_turns(spark.createDataFrame(rows, TURNS)).collect()
    blocks = repair_turns(spark.createDataFrame(rows, TURNS), 4).collect()
    for found in (whole, blocks):
        by_talk = {}
        for row in sorted(found, key=lambda row: (row["conv_id"], row["turn"])):
            by_talk.setdefault(row["conv_id"], []).append(row)
        for i, talk in enumerate(talks):
            cost, spoken = cost_and_roles(by_talk[i])
            assert cost == cheapest([role if role in ROLES else None for role in talk]), talk
            rest = spoken[1:] if spoken[0] == "system" else spoken
            assert rest == ["user", "assistant"] * (len(rest) // 2) + ["user"] * (len(rest) % 2)


def test_rendering_and_odd_rows(spark):
    # Made-up turns for the test.
    rows = [(1, 0, " Human", "Hi"), (1, 1, "user", "there"), (1, 2, "bot", None), (2, None, None, None), (None, 1, "user", "x"), (3, 1, "user", "y"), (3, 1, "user", "y")]
    found = repair_turns(spark.createDataFrame(rows, TURNS).withColumn("block", F.lit("clash"))).collect()
    assert len(found) == len(rows)
    own = sorted((row for row in found if row["conv_id"] == 1), key=lambda row: row["position"])
    assert "".join(row["rendered"] for row in own) == "<|user|>\nHi\nthere\n<|assistant|>\n\n"
    assert repair_turns(spark.createDataFrame([], TURNS)).collect() == []
