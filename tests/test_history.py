"""Place history: any order and repeats of batches give the history of one run."""

import datetime as dt

from mapweave.plans.history import place_periods, update_place_history
from mapweave.plans.places import PLACE_COLUMNS

SCHEMA = ("place_id string, name string, category string, subcategory string, primary_type string, types array<string>, rating double, "
          "user_rating_count int, price_level string, business_status string, latitude double, longitude double, address string, updated_at timestamp")


def seen(place, name, day, types=None):
    return (place, name, None, None, None, types, None, 1, None, None, 1.0, 2.0, None, dt.datetime(2024, 1, day))


ROWS = [seen("a", "x", 1), seen("a", "x", 2), seen("a", "x", 2), seen("a", "y", 4), seen("a", "x", 6), seen("b", "x", 3, ["p", None]),
        seen("b", "x", 5, [None, "p"]), seen("c", None, 1), seen("c", None, 9), seen("c", "", 10)]


def periods(history):
    return sorted((r["place_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["observations"], r["name"]) for r in history.collect())


WHOLE = [("a", 1, 4, 2, "x"), ("a", 4, 6, 1, "y"), ("a", 6, None, 1, "x"), ("b", 3, 5, 1, "x"), ("b", 5, None, 1, "x"),
         ("c", 1, 10, 2, None), ("c", 10, None, 1, "")]


def test_periods_of_made_up_observations(spark):
    assert periods(place_periods(spark.createDataFrame(ROWS, SCHEMA))) == WHOLE
    assert periods(place_periods(spark.createDataFrame([], SCHEMA))) == []


def test_late_and_repeated_batches(spark, scratch_dir):
    def batch(*numbers):
        return update_place_history(spark, spark.createDataFrame([ROWS[n] for n in numbers], SCHEMA).select(*PLACE_COLUMNS), f"{scratch_dir}/history")

    first = batch(0, 1, 4, 6, 9)
    assert ("a", 1, None, 3, "x") in periods(first)
    assert periods(batch(3, 2, 1, 5, 7, 8)) == WHOLE
    assert periods(batch(*range(len(ROWS)))) == WHOLE
