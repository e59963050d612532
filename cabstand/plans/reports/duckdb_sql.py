"""DuckDB SQL reference queries for the reports."""

from __future__ import annotations

import string

from cabstand.sources.duckdb_sql import WITH_TRIPS

_WITH_ZONE_REVENUE = f"""{WITH_TRIPS},
earned AS (
    SELECT coalesce(zone_name, 'Unknown Zone') AS pickup_zone, service AS service_type, pickup_month AS revenue_month,
        coalesce(sum(exact_total), 0) AS revenue
    FROM staged LEFT JOIN taxi_zone_lookup ON locationid = pulocationid GROUP BY ALL
)"""
_BETWEEN_LISTED_ZONES = """dated
    SEMI JOIN taxi_zone_lookup a ON a.locationid = pulocationid
    SEMI JOIN taxi_zone_lookup b ON b.locationid = dolocationid"""

TOP_ZONES_SQL = f"""{_WITH_ZONE_REVENUE}
SELECT service_type, revenue_month, row_number() OVER (period ORDER BY revenue DESC, pickup_zone)::INT AS place,
    pickup_zone, revenue, revenue::DOUBLE / nullif(sum(revenue) OVER period, 0)::DOUBLE AS revenue_share
FROM earned WINDOW period AS (PARTITION BY service_type, revenue_month) QUALIFY place <= 10"""


def _same_zone_subquery(select_expr: str, condition: str) -> str:
    return f"""(SELECT {select_expr} FROM earned e
        WHERE e.pickup_zone = z.pickup_zone AND e.service_type = z.service_type AND {condition})"""


def _growth_sql(lag_months: int) -> str:
    prior_month_filter = f"e.revenue > 0 AND e.revenue_month = z.revenue_month - INTERVAL {lag_months} MONTH"
    return _same_zone_subquery(
        "(z.revenue - e.revenue)::DOUBLE / e.revenue::DOUBLE", prior_month_filter
    )


REVENUE_GROWTH_SQL = f"""{_WITH_ZONE_REVENUE}
SELECT *, {_growth_sql(1)} AS month_growth, {_growth_sql(12)} AS year_growth,
    {_same_zone_subquery("sum(e.revenue)", "e.revenue_month BETWEEN date_trunc('year', z.revenue_month) AND z.revenue_month")}
        AS year_to_date
FROM earned z"""

REVENUE_CUBE_SQL = f"""{WITH_TRIPS},
labelled AS (
    SELECT date_trunc('quarter', pickup)::DATE AS pickup_quarter, borough,
        coalesce(description, 'Unknown') AS payment_description, exact_total, tip_amount
    FROM staged LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
    LEFT JOIN payment_type_lookup p ON p.payment_type = coalesce(staged.payment_type, 0)
)
SELECT grouping(pickup_quarter, borough, payment_description)::INT AS rollup_level, pickup_quarter, borough,
    payment_description, count(*) AS trips, coalesce(sum(exact_total), 0) AS revenue,
    coalesce(sum(tip_amount::DECIMAL(18,3)), 0) AS tips
FROM labelled GROUP BY CUBE (pickup_quarter, borough, payment_description) HAVING count(*) > 0"""

RATE_CODE_FARES_SQL = f"""{WITH_TRIPS}
SELECT service AS service_type, ratecodeid AS rate_code_id,
    CASE WHEN ratecodeid BETWEEN 1 AND 6
        THEN ['Standard', 'JFK', 'Newark', 'Nassau/Westchester', 'Negotiated', 'Group'][ratecodeid] END AS rate_name,
    count(*) AS trips, sum(exact_fare) AS total_fare
FROM staged GROUP BY ALL"""

BUSIEST_ROUTES_SQL = f"""{WITH_TRIPS}
SELECT service, pulocationid, dolocationid, count(*) AS trips,
    sum(count(*)) OVER (PARTITION BY service)::BIGINT AS service_trips
FROM delivered WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY service, pulocationid, dolocationid QUALIFY count(*) * 500 >= service_trips"""

ROUTE_TIMES_SQL = f"""{WITH_TRIPS},
routes AS (
    SELECT service, pulocationid, dolocationid, count(*) AS trips, list(seconds ORDER BY seconds) AS sorted,
        median(seconds) AS median_seconds, (count(*) - 1) * 0.9::DOUBLE AS place
    FROM {_BETWEEN_LISTED_ZONES} WHERE seconds > 0 GROUP BY service, pulocationid, dolocationid
)
SELECT service, pulocationid, dolocationid, trips, median_seconds,
    low + (high - low) * (place - floor(place)) AS p90_seconds
FROM (SELECT *, sorted[floor(place)::BIGINT + 1] AS low, sorted[ceil(place)::BIGINT + 1] AS high FROM routes)"""

SERVICE_SHARES_SQL = f"""{WITH_TRIPS}
SELECT locationid AS location_id, pickup_month, zone_name, count(*) FILTER (service = 'yellow') AS yellow_trips,
    count(*) FILTER (service = 'green') AS green_trips, count(*) FILTER (service = 'fhv') AS fhv_trips,
    fhv_trips / count(*) AS fhv_share,
    CASE WHEN fhv_trips >= greatest(green_trips, yellow_trips) THEN 'fhv'
        WHEN green_trips >= yellow_trips THEN 'green' ELSE 'yellow' END AS leader
FROM dated LEFT JOIN taxi_zone_lookup ON locationid = pulocationid GROUP BY locationid, pickup_month, zone_name"""


def _normalize_sql(column: str) -> str:
    return f"nullif(translate(trim({column}, ' '), '{string.ascii_lowercase}', '{string.ascii_uppercase}'), '')"


BASE_ACTIVITY_SQL = f"""{WITH_TRIPS}
SELECT base, pickup_month, count(*) AS trips, count(*) FILTER (sr_flag = 1) AS shared_trips,
    count(*) FILTER (own_base != base) AS borrowed_trips, count(DISTINCT pickup::DATE) AS active_days,
    count(DISTINCT pulocationid) AS pickup_zones
FROM (SELECT *, {_normalize_sql("dispatching_base_num")} AS base, {_normalize_sql("affiliated_base_number")} AS own_base FROM dated)
WHERE base IS NOT NULL GROUP BY base, pickup_month"""

PEAK_CONCURRENCY_SQL = f"""{WITH_TRIPS},
under_way AS (
    SELECT service, moment, step, sum(step) OVER (PARTITION BY service ORDER BY moment)::BIGINT AS n
    FROM (SELECT service, unnest([pickup, dropoff]) AS moment, unnest([1, -1]) AS step FROM dated WHERE seconds > 0)
)
SELECT service, moment::DATE AS trip_date, max(n) AS peak_trips, first(moment ORDER BY n DESC, moment) AS peak_time
FROM under_way WHERE step = 1 GROUP BY ALL"""

# Input edges for zone ranking.
ZONE_FLOWS_SQL = f"""{WITH_TRIPS}
SELECT service, pulocationid, dolocationid, count(*) FROM {_BETWEEN_LISTED_ZONES} GROUP BY ALL"""

# Input edges for the shortest-path search.
ROUTE_LEGS_SQL = f"""{WITH_TRIPS}
SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS leg_seconds
FROM {_BETWEEN_LISTED_ZONES} WHERE pulocationid != dolocationid AND seconds BETWEEN 60 AND 10800
GROUP BY pulocationid, dolocationid HAVING count(*) >= 3"""
