"""DuckDB SQL text for reference checks of point-in-region jobs (no spatial extension needed).

``WKT_PARTS`` turns POLYGON or MULTIPOLYGON text into nested lists
(parts, rings, [x, y]); ``COVERS`` tests a point against those lists with
the closed-polygon rule (edges count, holes excluded), by ray crossing.
"""

_VERTEX = "lambda v: [CAST(string_split(trim(v), ' ')[1] AS DOUBLE), CAST(string_split(trim(v), ' ')[2] AS DOUBLE)]"
_RINGS = "list_transform(string_split({body}, '),('), lambda r: list_transform(string_split(r, ','), " + _VERTEX + "))"

WKT_PARTS = (
    "CASE WHEN starts_with(upper(trim({w})), 'MULTIPOLYGON') THEN list_transform(string_split("
    "regexp_replace(regexp_replace(trim({w}), '^[A-Za-z]+\\s*\\(\\(\\(\\s*', ''), '\\s*\\)\\)\\)\\s*$', ''), ')),(('), "
    "lambda p: " + _RINGS.format(body="p") + ") "
    "ELSE [" + _RINGS.format(body="regexp_replace(regexp_replace(trim({w}), '^[A-Za-z]+\\s*\\(\\(\\s*', ''), "
                                  "'\\s*\\)\\)\\s*$', '')") + "] END")

_ON = ("abs((r[i + 1][1] - r[i][1]) * ({py} - r[i][2]) - (r[i + 1][2] - r[i][2]) * ({px} - r[i][1])) "
       "<= 1e-12 * greatest(abs(r[i + 1][1] - r[i][1]), abs(r[i + 1][2] - r[i][2]), 1e-300) "
       "AND {px} BETWEEN least(r[i][1], r[i + 1][1]) - 1e-12 AND greatest(r[i][1], r[i + 1][1]) + 1e-12 "
       "AND {py} BETWEEN least(r[i][2], r[i + 1][2]) - 1e-12 AND greatest(r[i][2], r[i + 1][2]) + 1e-12")
_CROSS = ("CASE WHEN ((r[i][2] > {py}) <> (r[i + 1][2] > {py})) AND ({px} < (r[i + 1][1] - r[i][1]) * "
          "({py} - r[i][2]) / (r[i + 1][2] - r[i][2]) + r[i][1]) THEN 1 ELSE 0 END")
_RING_POS = ("(CASE WHEN list_bool_or(list_transform(range(1, len(r)), lambda i: " + _ON + ")) THEN 0 "
             "WHEN list_sum(list_transform(range(1, len(r)), lambda i: " + _CROSS + ")) % 2 = 1 THEN 1 ELSE -1 END)")
_PART_POS = ("(CASE WHEN list_transform([q[1]], lambda r: " + _RING_POS + ")[1] = -1 THEN -1 "
             "WHEN coalesce(list_bool_or(list_transform(q[2:], lambda r: " + _RING_POS + " = 1)), false) THEN -1 "
             "WHEN list_transform([q[1]], lambda r: " + _RING_POS + ")[1] = 0 "
             "OR coalesce(list_bool_or(list_transform(q[2:], lambda r: " + _RING_POS + " = 0)), false) THEN 0 ELSE 1 END)")
POSITION = ("(CASE WHEN list_bool_or(list_transform({parts}, lambda q: " + _PART_POS + " = 1)) THEN 1 "
            "WHEN list_bool_or(list_transform({parts}, lambda q: " + _PART_POS + " = 0)) THEN 0 ELSE -1 END)")


def covers(parts: str, px: str, py: str) -> str:
    return "(" + POSITION.replace("{parts}", parts).replace("{px}", px).replace("{py}", py) + " >= 0)"


def interior(parts: str, px: str, py: str) -> str:
    return "(" + POSITION.replace("{parts}", parts).replace("{px}", px).replace("{py}", py) + " = 1)"


def regions_cte(name: str, where: str) -> str:
    """A CTE of boundary rows with parsed parts and bounds."""
    parts = WKT_PARTS.replace("{w}", "boundary")
    return (f"{name}_raw AS (SELECT *, CASE WHEN boundary IS NULL THEN NULL ELSE {parts} END AS parts "
            f"FROM boundaries WHERE {where}), "
            f"{name} AS (SELECT *, list_min(list_transform(flatten(flatten(parts)), lambda v: v[1])) AS bx0, "
            f"list_max(list_transform(flatten(flatten(parts)), lambda v: v[1])) AS bx1, "
            f"list_min(list_transform(flatten(flatten(parts)), lambda v: v[2])) AS by0, "
            f"list_max(list_transform(flatten(flatten(parts)), lambda v: v[2])) AS by1 FROM {name}_raw)")


def in_box(alias: str, px: str, py: str) -> str:
    return f"({px} BETWEEN {alias}.bx0 AND {alias}.bx1 AND {py} BETWEEN {alias}.by0 AND {alias}.by1)"


CURRENT_PLACES = ("cp AS (SELECT * FROM places QUALIFY row_number() OVER "
                  "(PARTITION BY place_id ORDER BY updated_at DESC) = 1)")

# Signed cross products of a closed ring's edges, and the ring-moment sums built from them.
_CROSS_I = "(r[i][1] * r[i + 1][2] - r[i + 1][1] * r[i][2])"
_RING_SUMS = ("struct_pack(a := list_sum(list_transform(range(1, len(r)), lambda i: " + _CROSS_I + ")), "
              "mx := list_sum(list_transform(range(1, len(r)), lambda i: (r[i][1] + r[i + 1][1]) * " + _CROSS_I + ")), "
              "my := list_sum(list_transform(range(1, len(r)), lambda i: (r[i][2] + r[i + 1][2]) * " + _CROSS_I + ")))")


def centroid_xy(parts: str) -> tuple[str, str]:
    """SQL for the planar centroid (area-weighted, shells positive and holes negative)."""
    signed = ("flatten(list_transform(" + parts + ", lambda q: list_transform(range(1, len(q) + 1), lambda k: "
              "list_transform([q[k]], lambda r: struct_pack(s := (CASE WHEN k = 1 THEN 1 ELSE -1 END) * "
              "sign(" + _RING_SUMS + ".a), m := " + _RING_SUMS + "))[1])))")
    a = f"list_sum(list_transform({signed}, lambda t: t.s * t.m.a))"
    mx = f"list_sum(list_transform({signed}, lambda t: t.s * t.m.mx))"
    my = f"list_sum(list_transform({signed}, lambda t: t.s * t.m.my))"
    return f"({mx}) / (3.0 * ({a}))", f"({my}) / (3.0 * ({a}))"


def haversine(lon1: str, lat1: str, lon2: str, lat2: str, radius: float = 6371008.8) -> str:
    return (f"(2 * {radius} * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))))")
