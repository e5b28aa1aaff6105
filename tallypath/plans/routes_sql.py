"""DuckDB reference SQL for the route queries, run against views named after the input tables."""

from tallypath.functions.itineraries import ALPHABET
from tallypath.plans.graph_sql import DEPOT_DISTANCES, WITH_ROADS

_DISTANCE_EXPR = "round(sqrt((a.x::DOUBLE - b.x) ** 2 + (a.y::DOUBLE - b.y) ** 2) * 1e6)::BIGINT AS dist_micro"
_COMPLEMENT_EXPR = f"translate(itinerary, '{ALPHABET}', '{ALPHABET[::-1]}')"


def _legs_sql(tours: str) -> str:
    return f"""(SELECT *, unnest(range(35))::INT AS leg FROM {tours})
    JOIN matrix ON ends = substr(itinerary, leg + 1, 2)"""


_WITH_RANKS = f"""
WITH valid AS (
    SELECT tour_id, itinerary FROM tours
    WHERE regexp_full_match(itinerary, '[A-Z0-9]{{36}}') AND list_unique(string_split(itinerary, '')) = 36
), matrix AS (
    SELECT a.city || b.city AS ends, instr('{ALPHABET}', a.city)::INT - 1 AS src,
           instr('{ALPHABET}', b.city)::INT - 1 AS dst, {_DISTANCE_EXPR}
    FROM cities a, cities b
), legs AS (
    SELECT * FROM {_legs_sql("valid")}
), scored AS (
    SELECT tour_id, itinerary, sum(dist_micro)::BIGINT AS length_micro FROM legs GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY length_micro, tour_id) - 1 AS rank FROM scored
), parents AS (
    SELECT * FROM ranked WHERE rank < (SELECT 2 * (count(*) // 4) FROM valid)
), pairs AS (
    SELECT a.rank // 2 AS pair_id, a.tour_id AS p1_id, b.tour_id AS p2_id, a.itinerary AS p1, b.itinerary AS p2
    FROM parents a JOIN parents b ON a.rank + 1 = b.rank WHERE a.rank % 2 = 0
)"""

_WITH_CHILDREN = f"""{_WITH_RANKS}, crossed AS (
    WITH RECURSIVE growing(pair_id, p1, p2, child) AS (
        SELECT pair_id, p1, p2, p1[1] FROM pairs
        UNION ALL
        SELECT pair_id, p1, p2, child || CASE
            WHEN NOT contains(child, a.ends[2]) AND (contains(child, b.ends[2]) OR a.dist_micro <= b.dist_micro)
                THEN a.ends[2]
            WHEN NOT contains(child, b.ends[2]) THEN b.ends[2]
            ELSE translate(p1, child, '')[1] END
        FROM growing
        JOIN matrix a ON a.ends = substr(p1 || p1, instr(p1, child[-1]), 2)
        JOIN matrix b ON b.ends = substr(p2 || p2, instr(p2, child[-1]), 2)
        WHERE length(child) < 36
    )
    SELECT pair_id, child AS itinerary FROM growing WHERE length(child) = 36
), children AS (
    SELECT 2 * pair_id AS child_id, itinerary FROM crossed
    UNION ALL SELECT 2 * pair_id + 1, {_COMPLEMENT_EXPR} FROM crossed
)"""

ENCODED_TOURS = f"""{_WITH_RANKS}
SELECT tour_id, [instr('{ALPHABET}', city)::INT - 1 FOR city IN string_split(itinerary, '')] AS tour FROM valid
"""
COMPLEMENT_TOURS = (
    f"{_WITH_RANKS} SELECT tour_id, {_COMPLEMENT_EXPR} AS itinerary FROM valid"
)
TOUR_LENGTHS = f"{_WITH_RANKS} SELECT * FROM scored"
TOUR_RANKS = f"{_WITH_RANKS} SELECT tour_id, length_micro, rank FROM ranked"
BEST_TOUR = f"{_WITH_RANKS} SELECT * EXCLUDE (rank) FROM ranked WHERE rank = 0"
PARENTS = f"{_WITH_RANKS} SELECT * FROM parents"
PARENT_PAIRS = f"{_WITH_RANKS} SELECT * FROM pairs"

TOUR_LEGS = f"""{_WITH_RANKS}
SELECT tour_id, leg, src, dst, dist_micro,
       sum(dist_micro) OVER (PARTITION BY tour_id ORDER BY leg)::BIGINT AS total_micro
FROM legs
"""

BEST_TOURS = f"""{_WITH_RANKS}, routes AS (
    SELECT *, count(*) OVER route AS copies FROM scored
    WINDOW route AS (PARTITION BY least(itinerary, reverse(itinerary)))
    QUALIFY tour_id = min(tour_id) OVER route
)
SELECT row_number() OVER (ORDER BY length_micro, tour_id)::INT - 1 AS rank, * FROM routes QUALIFY rank < 100
"""

CHILDREN = f"""{_WITH_CHILDREN}
SELECT child_id, itinerary, sum(dist_micro)::BIGINT AS length_micro FROM {_legs_sql("children")} GROUP BY ALL
"""

UNMUTATED_GENERATION = f"""{_WITH_CHILDREN}, survivors AS (
    SELECT * FROM ranked WHERE rank < (SELECT count(*) FROM valid) - (SELECT count(*) FROM parents)
)
SELECT rank AS tour_id, false AS is_child, itinerary FROM survivors
UNION ALL SELECT child_id + (SELECT count(*) FROM survivors), true, itinerary FROM children
"""

LEG_FREQUENCIES = f"""{_WITH_RANKS}, used AS (
    SELECT least(src, dst) AS city_a, greatest(src, dst) AS city_b,
           tour_id IN (SELECT tour_id FROM parents) AS is_parent
    FROM legs
)
SELECT city_a, city_b, count(*) FILTER (is_parent) AS parent_tours, count(*) FILTER (NOT is_parent) AS other_tours
FROM (SELECT src AS city_a, dst AS city_b FROM matrix WHERE src < dst) LEFT JOIN used USING (city_a, city_b)
GROUP BY ALL
"""

NETWORK_TOUR_LENGTHS = f"""{_WITH_RANKS}
SELECT tour_id, if(count(distance) = 35, sum(distance), NULL)::BIGINT AS road_length,
       35 - count(distance)::INT AS missing_legs
FROM legs LEFT JOIN ({WITH_ROADS} SELECT * FROM {DEPOT_DISTANCES}) ON origin = src::VARCHAR AND vertex = dst::VARCHAR
GROUP BY tour_id
"""

DISTANCE_MATRICES = f"""
WITH stops AS (SELECT DISTINCT * FROM route_stops WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT route_id, a.stop_no AS src, b.stop_no AS dst, {_DISTANCE_EXPR} FROM stops a JOIN stops b USING (route_id)
"""

_WITH_LISTED_LEGS = f"""
WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY stop_no)::INT - 1 AS place
    FROM (SELECT DISTINCT * FROM route_stops WHERE x IS NOT NULL AND y IS NOT NULL)
), legs AS (
    SELECT a.route_id, a.place AS leg, a.stop_no AS src, b.stop_no AS dst, {_DISTANCE_EXPR}
    FROM listed a LEFT JOIN listed b ON a.route_id = b.route_id AND a.place + 1 = b.place
)"""

ROUTE_LEGS = f"""{_WITH_LISTED_LEGS}
SELECT *, sum(dist_micro) OVER (PARTITION BY route_id ORDER BY leg)::BIGINT AS total_micro
FROM legs WHERE dst IS NOT NULL
"""

ROUTE_LENGTHS = f"""{_WITH_LISTED_LEGS}
SELECT route_id, list(src ORDER BY leg) AS tour, coalesce(sum(dist_micro), 0)::BIGINT AS length_micro
FROM legs GROUP BY route_id
"""
