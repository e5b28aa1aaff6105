"""DuckDB reference SQL for the graph queries, run against views named after the input tables."""


def _shortest_paths_sql(edges: str, origins: str = "SELECT '0'") -> str:
    """Build a Bellman-Ford subquery returning `(origin, vertex, distance, hops)` for every reachable vertex."""
    return f"""(
    WITH RECURSIVE best(origin, vertex, distance, hops) USING KEY (origin, vertex) AS (
        SELECT DISTINCT v, v, 0::BIGINT, 0 FROM (SELECT unnest([src, dst]) AS v FROM {edges}) WHERE v IN ({origins})
        UNION ALL
        SELECT offer.* FROM (
            SELECT origin, dst AS vertex, min(distance + weight) AS distance, min(hops) + 1
            FROM best JOIN {edges} ON vertex = src GROUP BY origin, dst
        ) offer LEFT JOIN recurring.best known USING (origin, vertex)
        WHERE known.distance IS NULL OR offer.distance < known.distance
    )
    SELECT * FROM best
)"""


_DEPOTS_SQL = "SELECT range::VARCHAR FROM range(36)"
_START_VERTICES_SQL = "SELECT start_vertex FROM path_requests"
_REVERSED_EDGES = "(SELECT dst AS src, src AS dst, weight FROM edges)"
_VERTICES_CTE = "vertices AS (SELECT DISTINCT unnest([src, dst]) AS vertex FROM edges)"

_WITH_RAW_GRAPH = rf"""
WITH split_lines AS (
    SELECT line_id, split_part(line, '=', 1) AS src, contains(line, '=') AS has_equals,
           [e FOR e IN string_split(substr(line, instr(line, '=') + 1), ';') IF e <> ''] AS entries
    FROM adjacency_lines WHERE regexp_matches(line, '[^ \t\n\x0B\f\r]')
), entries AS (
    SELECT line_id, entry_no::INT AS entry_no, src, split_part(entry, ',', 1) AS dst,
           try_cast(regexp_extract(split_part(entry, ',', 2), '^[+-]?[0-9]+$') AS INT)::BIGINT AS weight
    FROM (SELECT line_id, src, unnest(range(len(entries))) AS entry_no, unnest(entries) AS entry FROM split_lines)
), bad_lines AS (
    SELECT line_id FROM split_lines WHERE NOT has_equals UNION SELECT line_id FROM entries WHERE weight IS NULL
), edges AS (
    SELECT * FROM entries ANTI JOIN bad_lines USING (line_id)
), {_VERTICES_CTE}"""

WITH_ROADS = f"""
WITH roads AS (
    SELECT src, dst, weight::BIGINT AS weight FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND weight >= 0
), edges AS (
    SELECT src, dst, min(weight) AS weight FROM roads GROUP BY ALL
), {_VERTICES_CTE}"""

_WITH_UPDATED_EDGES = f"""{WITH_ROADS}, winners AS (
    SELECT src, dst, weight::BIGINT AS weight, update_id FROM edge_updates
    WHERE src IS NOT NULL AND dst IS NOT NULL AND (weight IS NULL OR weight >= 0)
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, update_id DESC) = 1
), updated AS (
    SELECT * FROM winners WHERE weight IS NOT NULL
    UNION ALL SELECT *, NULL FROM edges ANTI JOIN winners USING (src, dst)
)"""


def _with_shortest_path_trees(origins: str) -> str:
    return f"""{WITH_ROADS}, reached AS {_shortest_paths_sql("edges", origins)}, trees AS (
    SELECT here.*, min(before.vertex) AS predecessor
    FROM reached here LEFT JOIN (edges JOIN reached before ON src = before.vertex)
      ON dst = here.vertex AND before.origin = here.origin
     AND before.hops + 1 = here.hops AND before.distance + weight = here.distance
    GROUP BY ALL
)"""


def _distances_after_steps_sql(steps: int) -> str:
    return f"""{_WITH_RAW_GRAPH}, walks AS (
    WITH RECURSIVE walk(vertex, distance, hops) AS (
        SELECT '0', 0::BIGINT, 0
        UNION ALL
        SELECT dst, min(distance + weight), hops + 1 FROM walk JOIN edges ON vertex = src
        WHERE hops < {steps} GROUP BY dst, hops
    )
    SELECT * FROM walk
)
SELECT vertex, min(walks.distance) AS distance,
       min(walks.distance) IS DISTINCT FROM min(walks.distance) FILTER (hops < {steps}) AS active
FROM vertices LEFT JOIN walks USING (vertex) GROUP BY vertex
"""


RAW_EDGES = f"{_WITH_RAW_GRAPH} SELECT src, dst, weight FROM edges"

PARSED_ADJACENCY = f"""{_WITH_RAW_GRAPH}
SELECT *, false AS malformed FROM edges UNION ALL SELECT line_id, 0, NULL, NULL, NULL, true FROM bad_lines
"""

ADJACENCY_EXPORT = rf"""{WITH_ROADS}
SELECT src, count(*) AS neighbours, src || '=' || string_agg(dst || ',' || weight, ';' ORDER BY dst) AS line
FROM edges WHERE NOT regexp_matches(src || dst, '[=;,\r\n]') GROUP BY src
"""

INITIAL_DISTANCES = _distances_after_steps_sql(0)
FIRST_RELAXATION = f"{_WITH_RAW_GRAPH} SELECT dst AS vertex, weight AS distance FROM edges WHERE src = '0'"
ONE_HOP_DISTANCES = _distances_after_steps_sql(1)
HOP_LIMITED_DISTANCES = _distances_after_steps_sql(4)
ACTIVE_FRONTIER = f"SELECT * FROM ({HOP_LIMITED_DISTANCES}) WHERE active"

SHORTEST_DISTANCES = f"""{_WITH_RAW_GRAPH}
SELECT vertex, distance FROM vertices LEFT JOIN {_shortest_paths_sql("edges")} USING (vertex)
"""

LAST_DEPOT_DISTANCE = f"SELECT * FROM ({SHORTEST_DISTANCES}) WHERE vertex = '35'"

ROAD_DISTANCES = f"""{WITH_ROADS}
SELECT vertex, distance FROM vertices LEFT JOIN {_shortest_paths_sql("edges")} USING (vertex)
"""

ROAD_DISTANCE = f"SELECT '0' AS source, vertex AS target, distance FROM ({ROAD_DISTANCES}) WHERE vertex = '100'"

HOP_COUNTS = f"""{WITH_ROADS}
SELECT vertex, hops FROM vertices LEFT JOIN {_shortest_paths_sql("(SELECT src, dst, 1 AS weight FROM edges)")} USING (vertex)
"""

SHORTEST_PATH_TREE = (
    _with_shortest_path_trees("SELECT '0'") + " SELECT * EXCLUDE (origin) FROM trees"
)

REQUEST_DISTANCES = f"""{WITH_ROADS}
SELECT request_id,
       CASE WHEN distance IS NOT NULL THEN 'ok'
            WHEN start_vertex IN (FROM vertices) AND end_vertex IN (FROM vertices) THEN 'unreachable'
            ELSE 'unknown' END AS status,
       distance
FROM (SELECT DISTINCT * FROM path_requests)
LEFT JOIN {_shortest_paths_sql("edges", _START_VERTICES_SQL)} ON origin = start_vertex AND vertex = end_vertex
"""

EDGE_LOADS = f"""{_with_shortest_path_trees(_START_VERTICES_SQL)}, steps AS (
    WITH RECURSIVE back(request_id, origin, src, dst) AS (
        SELECT DISTINCT request_id, start_vertex, end_vertex, NULL::VARCHAR FROM path_requests
        UNION ALL
        SELECT request_id, back.origin, predecessor, vertex
        FROM back JOIN trees ON back.origin = trees.origin AND src = vertex WHERE predecessor IS NOT NULL
    )
    SELECT * FROM back WHERE dst IS NOT NULL
)
SELECT src, dst, count(*) AS requests, count(DISTINCT origin) AS starts FROM steps GROUP BY ALL
"""

DEPOT_DISTANCES = _shortest_paths_sql("edges", _DEPOTS_SQL)

NEAREST_DEPOT = f"""{WITH_ROADS}
SELECT vertex, origin AS depot, distance FROM vertices LEFT JOIN {DEPOT_DISTANCES} USING (vertex)
QUALIFY row_number() OVER (PARTITION BY vertex ORDER BY distance, origin::INT) = 1
"""

SERVICE_AREAS = f"""{WITH_ROADS}
SELECT origin AS depot, vertex, distance, count(*) OVER (PARTITION BY vertex)::INT AS depots
FROM {DEPOT_DISTANCES} WHERE distance <= 120
"""

ROUND_TRIP_DISTANCES = f"""{WITH_ROADS}
SELECT vertex, there.distance AS outbound, back.distance AS inbound, outbound + inbound AS round_trip
FROM vertices LEFT JOIN {_shortest_paths_sql("edges")} there USING (vertex) LEFT JOIN {_shortest_paths_sql(_REVERSED_EDGES)} back USING (vertex)
"""

CLOSURE_IMPACT = f"{WITH_ROADS}, before AS {_shortest_paths_sql('edges')}" + " UNION ALL ".join(
    f"""
SELECT '{closed}' AS closed, vertex, before.distance AS old_distance, detour.distance AS new_distance
FROM before LEFT JOIN {_shortest_paths_sql(f"(FROM edges WHERE '{closed}' NOT IN (src, dst))")} detour USING (vertex)
WHERE vertex NOT IN ('0', '{closed}') AND new_distance IS DISTINCT FROM old_distance
""" for closed in "123"
)

VERTEX_DEGREES = f"""{WITH_ROADS}
SELECT vertex,
       (SELECT count(*) FROM roads WHERE src = vertex) AS out_edges,
       (SELECT count(*) FROM roads WHERE dst = vertex) AS in_edges,
       (SELECT count(*) FROM edges WHERE src = vertex AND dst <> src) AS out_neighbours,
       (SELECT count(*) FROM edges WHERE dst = vertex AND dst <> src) AS in_neighbours,
       (SELECT count(*) FROM roads WHERE src = vertex AND dst = src) AS loops
FROM vertices
"""

EDGE_UPSERT = f"{_WITH_UPDATED_EDGES} SELECT * FROM updated"

DISTANCES_AFTER_UPDATES = f"""{_WITH_UPDATED_EDGES}
SELECT vertex, before.distance AS old_distance, now.distance AS new_distance,
       old_distance IS DISTINCT FROM new_distance AS changed
FROM (FROM vertices UNION SELECT unnest([src, dst]) FROM updated)
LEFT JOIN {_shortest_paths_sql("edges")} before USING (vertex) LEFT JOIN {_shortest_paths_sql("updated")} now USING (vertex)
"""

_LANDMARKS_SQL = "SELECT range::VARCHAR FROM range(8)"
STOP_DISTANCES_BY_LANDMARKS = f"""{WITH_ROADS}, stops AS (
    SELECT DISTINCT route_id, stop_no, vertex FROM route_stops SEMI JOIN vertices USING (vertex)
)
SELECT a.route_id, a.stop_no AS src, b.stop_no AS dst,
       min(if(a.vertex = b.vertex, 0, inward.distance + outward.distance)) AS estimate
FROM stops a JOIN stops b ON a.route_id = b.route_id AND a.stop_no <> b.stop_no
LEFT JOIN {_shortest_paths_sql(_REVERSED_EDGES, _LANDMARKS_SQL)} inward ON inward.vertex = a.vertex
LEFT JOIN {_shortest_paths_sql("edges", _LANDMARKS_SQL)} outward ON outward.vertex = b.vertex AND outward.origin = inward.origin
GROUP BY ALL
"""
