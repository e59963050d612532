"""Cluster near-duplicate trip records using connected components.

Two records are linked if they share a route and their pickup and dropoff times each differ by at most five
seconds. To avoid pairwise comparisons, records are bucketed by pickup and dropoff time into a grid of 6 by 6
second cells. All records in a cell are linked, so each cell is aggregated to a single row. That row stores
an occupancy bitmask of the cell's 36 positions, plus bitmasks of the positions within tolerance in
neighbouring cells. Two cells are linked if one's tolerance mask overlaps the other's occupancy mask.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, count, expr, struct

from cabstand.functions.clock import epoch_seconds, from_epoch_seconds
from cabstand.operators.components import connected_components
from cabstand.operators.filters import filter_not_null
from cabstand.operators.joins import lookup_join
from cabstand.scratch import materialize
from cabstand.sources.trips import (
    ROUTE_COLUMNS,
    TIME_COLUMNS,
    service_bit,
    with_source_column_names,
)

TOLERANCE_SECONDS = 5

_CELL_SIZE = TOLERANCE_SECONDS + 1
_CELL_POSITIONS = list(product(range(_CELL_SIZE), repeat=2))
# Links are symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
_CELL_KEY = (*ROUTE_COLUMNS, "x", "y")


def cluster_near_duplicates(trips: DataFrame) -> DataFrame:
    """Return the route, first record's timestamps, last pickup and counts for each cluster of two or more records."""
    cells = materialize(
        _build_grid_cells(filter_not_null(trips, *TIME_COLUMNS, *ROUTE_COLUMNS))
    )
    components = connected_components(_find_linked_cells(cells)).select(
        "node.*", "root"
    )
    first_record = struct(
        expr(f"x * {_CELL_SIZE} + first div {_CELL_SIZE} AS pickup"),
        expr(f"y * {_CELL_SIZE} + first % {_CELL_SIZE} AS dropoff"),
    )
    clusters = (
        lookup_join(cells, components, list(_CELL_KEY))
        .filter("root IS NOT NULL OR n_records > 1")
        .groupBy(
            *ROUTE_COLUMNS,
            coalesce("root.x", "x").alias("root_x"),
            coalesce("root.y", "y").alias("root_y"),
        )
        .agg(
            F.min(first_record).alias("first"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("n_records").alias("n_records"),
            bit_count(bit_or("services")).cast("bigint").alias("n_services"),
        )
    )
    return with_source_column_names(
        clusters.select(
            *ROUTE_COLUMNS,
            from_epoch_seconds("first.pickup").alias("pickup_datetime"),
            from_epoch_seconds("first.dropoff").alias("dropoff_datetime"),
            "last_pickup",
            "n_records",
            "n_services",
        )
    )


def _build_grid_cells(trips: DataFrame) -> DataFrame:
    bucketed_trips = trips.withColumns(
        {
            "pickup": epoch_seconds("pickup_datetime"),
            "dropoff": epoch_seconds("dropoff_datetime"),
        }
    ).withColumns(
        {
            "x": expr(f"floor(pickup / {_CELL_SIZE})"),
            "y": expr(f"floor(dropoff / {_CELL_SIZE})"),
            "position": expr(
                f"int(pmod(pickup, {_CELL_SIZE}) * {_CELL_SIZE} + pmod(dropoff, {_CELL_SIZE}))"
            ),
        }
    )
    tolerance_masks = (
        expr(
            f"bit_or(array({', '.join(f'{mask}L' for mask in _build_tolerance_masks(*offset))})[position]) AS reach_{index}"
        )
        for index, offset in enumerate(_NEIGHBOUR_OFFSETS)
    )
    return bucketed_trips.groupBy(*_CELL_KEY).agg(
        count("*").alias("n_records"),
        bit_or(service_bit()).alias("services"),
        F.min("position").alias("first"),
        F.max("pickup_datetime").alias("last_pickup"),
        expr("bit_or(shiftleft(1L, position)) AS taken"),
        *tolerance_masks,
    )


def _build_tolerance_masks(dx: int, dy: int) -> list[int]:
    """Return one bitmask per cell position, marking positions within tolerance in the cell at offset ``(dx, dy)``."""
    return [
        sum(
            1 << bit
            for bit, (other_x, other_y) in enumerate(_CELL_POSITIONS)
            if max(
                abs(dx * _CELL_SIZE + other_x - x), abs(dy * _CELL_SIZE + other_y - y)
            )
            <= TOLERANCE_SECONDS
        )
        for x, y in _CELL_POSITIONS
    ]


def _find_linked_cells(cells: DataFrame) -> DataFrame:
    """Return one edge per pair of linked cells. Each cell has at most four outgoing and four incoming edges."""
    stack_args = ", ".join(
        f"x + {dx}, y + {dy}, reach_{index}"
        for index, (dx, dy) in enumerate(_NEIGHBOUR_OFFSETS)
    )
    probes = cells.select(
        *ROUTE_COLUMNS,
        struct(*_CELL_KEY).alias("origin"),
        expr(f"stack({len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (to_x, to_y, reach)"),
    )
    candidates = probes.filter("reach != 0").withColumnsRenamed(
        {"to_x": "x", "to_y": "y"}
    )
    edges = candidates.join(cells.select(*_CELL_KEY, "taken"), list(_CELL_KEY)).filter(
        "(reach & taken) != 0"
    )
    return edges.select("origin", struct(*_CELL_KEY).alias("neighbour"))
