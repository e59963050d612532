"""Score trips for anomalous combinations of values that would individually pass static checks.

Each trip is compared with a peer group on several signals: distance against trips on the same route,
duration against trips of similar distance in the same hour, and so on. A peer group's baseline is its
median and interquartile range, which are robust to outliers. Fitting takes one pass to build histograms,
and scoring takes one pass that joins the small baseline table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabstand.operators.joins import lookup_join
from cabstand.operators.quantiles import exact_quantiles
from cabstand.plans.star.models import with_zones
from cabstand.sources.trips import with_duration_seconds


@dataclass(frozen=True)
class Signal:
    """A measure, its peer group keys, and coarser fallback keys for when the peer group is too small."""

    measure: str
    peers: tuple[str, ...]
    broad_peers: tuple[str, ...]


SIGNALS = {
    "distance": Signal(
        "trip_distance",
        ("pickup_zone", "dropoff_zone"),
        ("pickup_borough", "dropoff_borough"),
    ),
    "duration": Signal("seconds / 60", ("distance_band", "hour"), ("distance_band",)),
    "fare": Signal(
        "fare_amount",
        ("rate_code_id", "distance_band", "duration_band"),
        ("distance_band",),
    ),
    "tip": Signal("tip_amount", ("payment_type", "fare_band"), ("fare_band",)),
    "surcharges": Signal(
        "total_amount - fare_amount - coalesce(tip_amount, 0)",
        ("service_type", "pickup_borough", "dropoff_borough"),
        ("service_type",),
    ),
}
MIN_PEER_GROUP_SIZE = 20

_FEATURE_EXPRS = {
    "hour": "hour(pickup_datetime)",
    "distance_band": "floor(asinh(trip_distance) * 5)",
    "duration_band": "floor(asinh(seconds / 60) * 3)",
    "fare_band": "floor(asinh(fare_amount) * 3)",
}
# Measures are binned on an asinh scale, which is logarithmic for large values but also handles zero and
# negative values. Each bin is about two percent wide.
_BINS_PER_UNIT = 50
# Flat fares and duplicate records have zero spread; this floor keeps small differences from looking anomalous.
_MIN_SPREAD_BINS = 5
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_peer_baselines(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the median (``centre``) and scaled IQR (``spread``) of each peer group that meets the minimum size."""
    pairs = [
        f"{name}_{level}, {name}_steps"
        for name in SIGNALS
        for level in ("peers", "broad_peers")
    ]
    unpivoted = _with_signal_features(trips, locations).selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (peers, steps)"
    )
    quartiles = exact_quantiles(
        unpivoted, ["peers"], "steps", {"low": 0.25, "centre": 0.5, "high": 0.75}
    )
    spread = f"greatest((high - low) / {_NORMAL_IQR}, {_MIN_SPREAD_BINS}) AS spread"
    return quartiles.filter(col("count") >= MIN_PEER_GROUP_SIZE).selectExpr(
        "peers", "centre", spread
    )


def score_trips(
    trips: DataFrame, locations: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Add a robust z-score per signal (``<signal>_deviation``), the ``anomaly_score`` and the ``main_signal``.

    The anomaly score is the L2 norm of the deviations. A deviation is null, and does not contribute to the
    score, if the measure is missing or neither peer group has a baseline.
    """
    scored = _with_signal_features(trips, locations)
    for name in SIGNALS:
        for level in ("peers", "broad_peers"):
            lookup = baselines.selectExpr(
                f"peers AS {name}_{level}",
                f"struct(centre, spread) AS {name}_{level}_norm",
            )
            scored = lookup_join(scored, lookup, f"{name}_{level}")

    def build_deviation_expr(name: str) -> str:
        baseline = f"coalesce({name}_peers_norm, {name}_broad_peers_norm)"
        return f"({name}_steps - {baseline}.centre) / {baseline}.spread AS {name}_deviation"

    sum_of_squares = " + ".join(
        f"coalesce({name}_deviation * {name}_deviation, 0)" for name in SIGNALS
    )
    max_deviation = (
        f"greatest({', '.join(f'abs({name}_deviation)' for name in SIGNALS)})"
    )
    when_clauses = " ".join(
        f"WHEN abs({name}_deviation) THEN '{name}'" for name in SIGNALS
    )
    return scored.selectExpr(
        *trips.columns, *map(build_deviation_expr, SIGNALS)
    ).selectExpr(
        "*",
        f"sqrt({sum_of_squares}) AS anomaly_score",
        f"CASE {max_deviation} {when_clauses} END AS main_signal",
    )


def _with_signal_features(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each signal's binned measure and a 64-bit hash ID for each of its two peer groups."""

    def build_group_id_expr(alias: str, keys: tuple[str, ...]) -> str:
        return f"xxhash64('{alias}', {', '.join(f'{key}, {key} IS NULL' for key in keys)}) AS {alias}"

    signal_exprs = []
    for name, signal in SIGNALS.items():
        signal_exprs += [
            f"try_cast(rint(asinh({signal.measure}) * {_BINS_PER_UNIT}) AS int) AS {name}_steps",
            build_group_id_expr(f"{name}_peers", signal.peers),
            build_group_id_expr(f"{name}_broad_peers", signal.broad_peers),
        ]
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items())
    return (
        with_duration_seconds(with_zones(trips, locations))
        .selectExpr("*", *feature_exprs)
        .selectExpr("*", *signal_exprs)
    )
