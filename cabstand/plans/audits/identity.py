"""Trip key audits: duplicates, hash collisions and reversals under different key definitions.

Every job starts by aggregating per key, so partial aggregation reduces a heavily duplicated trip to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    xxhash64,
)

from cabstand.functions.clock import month_start
from cabstand.functions.keys import row_hash_hex
from cabstand.functions.money import AMOUNT_TYPE, from_thousandths, to_thousandths
from cabstand.operators.joins import filter_by_lookup
from cabstand.operators.projection import union_all
from cabstand.scratch import materialize
from cabstand.sources.trips import (
    COMPOSITE_KEY,
    FIVE_COLUMN_KEY,
    ROUTE_COLUMNS,
    SEVEN_COLUMN_KEY,
    SURROGATE_KEY,
    TIME_COLUMNS,
    service_bit,
    with_source_column_names,
)

KEY_DEFINITIONS = {
    "surrogate": SURROGATE_KEY,
    "five_columns": FIVE_COLUMN_KEY,
    "seven_columns": SEVEN_COLUMN_KEY,
    "composite": COMPOSITE_KEY,
}


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicate composite keys with their row, service and file counts."""
    per_file = trips.groupBy(*COMPOSITE_KEY, "service_type", "file_month").count()
    per_key = per_file.groupBy(*COMPOSITE_KEY).agg(
        F.sum("count").alias("n_records"),
        bit_count(bit_or(service_bit())).cast("bigint").alias("n_services"),
        count("*").alias("n_files"),
    )
    duplicates = per_key.filter("n_records > 1").withColumn(
        "fare_amount", col("fare_amount").cast(AMOUNT_TYPE)
    )
    return with_source_column_names(duplicates)


def compare_keys(trips: DataFrame) -> DataFrame:
    """Count distinct keys and duplicate rows for each service and key definition."""
    key_counts = union_all(
        trips.groupBy(*dict.fromkeys(("service_type", *key)))
        .count()
        .select(
            col("service_type").alias("service"), lit(name).alias("definition"), "count"
        )
        for name, key in KEY_DEFINITIONS.items()
    )
    return key_counts.groupBy("service", "definition").agg(
        count("*").alias("distinct_keys"),
        count_if(col("count") > 1).alias("repeated_keys"),
        F.sum(col("count") - 1).alias("surplus_rows"),
        F.max("count").alias("largest_group"),
    )


def find_hash_collisions(trips: DataFrame) -> DataFrame:
    """Find five-column hashes shared by distinct trips whose key values concatenate to the same string.

    An insert-only merge drops the later of two colliding trips if they arrive in different files. Colliding
    trips have the same timestamps and concatenated ids, but different field boundaries. A first pass finds
    candidates using two numbers per row, so only those few rows need the full hash and distinct counts.
    """
    id_exprs = [
        f"coalesce(string({column}), '')" for column in ("vendor_id", *ROUTE_COLUMNS)
    ]
    # Like the row hash, xxhash64 skips nulls, so a single non-null timestamp hashes the same in either column.
    keyed_trips = trips.withColumn(
        "text_id",
        xxhash64("service_type", *TIME_COLUMNS, expr(f"concat({', '.join(id_exprs)})")),
    )
    length_signature = f"(length({id_exprs[0]}) * 100 + length({id_exprs[1]})) * 2 + int(pickup_datetime IS NULL)"
    grouped_signatures = keyed_trips.selectExpr(
        "text_id", f"{length_signature} AS lengths"
    ).groupBy("text_id")
    candidates = materialize(
        grouped_signatures.agg(expr("min(lengths) < max(lengths) AS mixed")).filter(
            "mixed"
        )
    )
    per_hash = (
        filter_by_lookup(keyed_trips, ["text_id"], candidates, "text_id")
        .groupBy("service_type", row_hash_hex(FIVE_COLUMN_KEY).alias("unique_row_id"))
        .agg(
            count_distinct(struct(*FIVE_COLUMN_KEY)).alias("distinct_trips"),
            count("*").alias("n_records"),
            count_distinct("file_month").alias("n_files"),
        )
    )
    return with_source_column_names(per_hash.filter("distinct_trips > 1"))


def find_amended_trips(trips: DataFrame) -> DataFrame:
    """Find trips whose total amount differs between their first and latest files.

    A merge on the five-column hash never updates the first total. If a file contains multiple records
    for a trip, such as a charge and its reversal, the maximum total is used for that file.
    """
    per_trip = trips.groupBy("service_type", *FIVE_COLUMN_KEY).agg(
        expr(
            "max(struct(-unix_date(file_month) AS age, total_amount, file_month)) AS first"
        ),
        expr("max(struct(file_month, total_amount)) AS latest"),
    )
    amended = per_trip.filter(
        "NOT first.total_amount <=> latest.total_amount"
    ).selectExpr(
        "service_type",
        *FIVE_COLUMN_KEY,
        "first.file_month AS first_file_month",
        "latest.file_month AS latest_file_month",
        f"CAST(first.total_amount AS {AMOUNT_TYPE}) AS first_total",
        f"CAST(latest.total_amount AS {AMOUNT_TYPE}) AS latest_total",
    )
    return with_source_column_names(amended)


def match_refunds(trips: DataFrame) -> DataFrame:
    """Count reversals, charges and unmatched reversals for each reversed trip and absolute fare."""
    fare = col("fare_amount")
    per_fare = (
        trips.filter(fare != 0)
        .groupBy("service_type", *FIVE_COLUMN_KEY, F.abs(fare).alias("fare"))
        .agg(count_if(fare < 0).alias("reversals"), count_if(fare > 0).alias("charges"))
    )
    refunds = per_fare.filter("reversals > 0").withColumns(
        {
            "fare": col("fare").cast(AMOUNT_TYPE),
            "unmatched": expr("greatest(reversals - charges, 0)"),
        }
    )
    return with_source_column_names(refunds)


def reconcile_reports(trips: DataFrame) -> DataFrame:
    """Reconcile trip counts and fares between the monthly and daily reports, by taxi service and month.

    The monthly report drops rows with a null vendor. The daily report keeps them but deduplicates on
    the composite key, preferring green taxi records.
    """
    per_key = trips.groupBy(*COMPOSITE_KEY).agg(
        expr("count_if(service_type = 'green') AS green"),
        expr(
            "count_if(service_type = 'green' AND vendor_id IS NOT NULL) AS green_with_vendor"
        ),
        expr("count_if(service_type = 'yellow') AS yellow"),
        expr(
            "count_if(service_type = 'yellow' AND vendor_id IS NOT NULL) AS yellow_with_vendor"
        ),
    )
    report_counts = per_key.select(
        month_start("pickup_datetime").alias("pickup_month"),
        coalesce(to_thousandths("fare_amount"), lit(0)).alias("fare"),
        expr(
            "stack(2, 'green', green, green_with_vendor, 1, 'yellow', yellow, yellow_with_vendor, int(green = 0)) "
            "AS (service, delivered, monthly, daily)"
        ),
    ).filter("delivered > 0")
    return report_counts.groupBy("service", "pickup_month").agg(
        expr("sum(monthly) AS monthly_trips"),
        expr("sum(delivered - monthly) AS no_vendor_rows"),
        expr("sum(daily) AS daily_trips"),
        expr("sum(delivered - daily) AS duplicate_rows"),
        from_thousandths(expr("sum(monthly * fare)")).alias("monthly_fare"),
        from_thousandths(expr("sum(daily * fare)")).alias("daily_fare"),
    )
