"""Shapes cut and united by cells, and grid cells that lie wholly inside an area."""

import os

import pytest
from pyspark.sql import functions as F

from mapweave.functions import geometry as G
from mapweave.operators import grids
from mapweave.operators import overlay as O
from mapweave.operators.buffers import buffer
from mapweave.plans.grids import site_suitability_grid
from mapweave.plans.regions import boundary_selection, to_wkb
from tests.conftest import data_root


def layer(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, wkt string")
    return rows.select("id", G.from_wkt(F.col("wkt")).alias("geometry"))


def rectangle(x0, y0, x1, y1):
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


def test_pieces_of_a_large_shape_add_up_to_it(spark):
    ring = "POLYGON ((0.3 0.3, 9.7 0.1, 8.2 5, 9.9 9.6, 0.2 9.8, 0.3 0.3), (3 3, 3 6, 6 6, 6 3, 3 3))"
    shapes = layer(spark, ring, *(rectangle(i, 20, i + 0.5, 20.5) for i in range(9)), "LINESTRING (0 0, 30 30)")
    pieces = O.cut_by_cell(shapes)
    areas = lambda df: {row[0]: pytest.approx(row[1]) for row in df.groupBy("id").agg(F.sum(G.planar_area(F.col("geometry")))).collect()}
    assert areas(pieces) == areas(shapes)
    assert pieces.where("id = 0").count() > 9
    assert pieces.where("id > 0").count() == shapes.count() - 1


def test_unions_gather_neighbours_first(spark):
    # A third of all shapes lies on one spot, the others tile a square.
    tiles = [rectangle(i % 12, i // 12, i % 12 + 1, i // 12 + 1) for i in range(144)]
    shapes = layer(spark, *tiles, *[rectangle(3.2, 3.2, 3.8, 3.8)] * 72)
    united = O.gathered_unions(shapes, []).select(F.size("members"), O.union_many(F.col("members")).alias("g"))
    members, shape = united.first()
    assert members <= O.GROWTH**2
    assert united.select(G.planar_area(F.col("g"))).first()[0] == pytest.approx(144)
    assert len(shape["parts"]) == 1


@pytest.mark.parametrize("grid", [grids.grid_hexagon, grids.grid_square])
def test_inner_cells_are_covered_by_all_shapes_together(spark, grid):
    def cells(*texts):
        size = {"side_km": 20.0} if grid is grids.grid_hexagon else {"cell_km": 20.0}
        return {row["grid_id"] if grid is grids.grid_hexagon else (row["longitude"], row["latitude"])
                for row in grid(layer(spark, *texts), inner=True, **size).collect()}

    whole = cells(rectangle(0, 0, 3, 3))
    assert len(whole) > 50
    # Two halves are as good as the whole, also where a cell spans both.
    assert cells(rectangle(0, 0, 1.47, 3), rectangle(1.47, 0, 3, 3)) == whole
    # A narrow gap across the square rejects the cells that it runs through.
    gap = cells(rectangle(0, 0, 1.47, 3), rectangle(1.471, 0, 3, 3))
    slit = cells("POLYGON ((0 0, 3 0, 3 3, 0 3, 0 0), (1.47 0.01, 1.47 2.99, 1.471 2.99, 1.471 0.01, 1.47 0.01))")
    assert gap < whole
    assert slit == gap


def test_best_sites_follow_from_their_scores(spark):
    base = os.path.join(data_root(), "sf0.001")
    rows = site_suitability_grid(spark, base).orderBy("rank").collect()
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))

    def scaled(name):
        values = [row[name] for row in rows]
        least, most = min(values), max(values)
        return [(value - least) / (most - least) if most > least else 0 for value in values]

    expected = [2 * p + c - h for p, c, h in zip(*map(scaled, ("population", "place_count", "hospital_km")))]
    assert [row["score"] for row in rows] == pytest.approx(expected)
    assert expected == pytest.approx(sorted(expected, reverse=True))


def test_holes_may_have_any_number_of_corners(spark):
    shape = layer(spark, "POLYGON ((0 0, 2 0, 2 2, 1 2.5, 0 2, 0 0), (0.5 0.5, 0.5 1, 1 0.5, 0.5 0.5))", "POINT (1 2)")
    wkb = [bytes(row[0]) for row in shape.select(to_wkb(F.col("geometry"))).collect()]
    assert [len(value) for value in wkb] == [1 + 4 + 4 + 2 * 4 + (6 + 4) * 16, 1 + 4 + 16]
    wide = buffer(shape.where("id = 0"), 1000.0).select(G.planar_area(F.col("geometry"))).first()[0]
    assert wide > shape.select(G.planar_area(F.col("geometry"))).first()[0]


def test_a_missing_filter_is_an_error(spark):
    base = os.path.join(data_root(), "sf0.001")
    assert boundary_selection(spark, base).count() > 0
    for level in ("district", "rto", "tehsil"):
        with pytest.raises(ValueError):
            boundary_selection(spark, base, level)
