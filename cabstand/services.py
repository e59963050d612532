"""The three trip services, their source columns and code lookups."""

from __future__ import annotations

from dataclasses import dataclass

from cabstand.periods import Month

# Maps column names to SQL types, in column order.
Schema = dict[str, str]


@dataclass(frozen=True)
class Service:
    """A trip service and its standard columns, in file order."""

    name: str
    columns: tuple[str, ...]

    @property
    def pickup(self) -> str:
        return self.columns[1]

    @property
    def dropoff(self) -> str:
        return self.columns[2]

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    def file_name(self, month: Month, extension: str = "csv") -> str:
        return f"{self.table}_{month}.{extension}"


YELLOW = Service(
    "yellow",
    (
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)
GREEN = Service(
    "green",
    (
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)
FHV = Service(
    "fhv",
    (
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "sr_flag",
        "affiliated_base_number",
    ),
)

TAXIS = (YELLOW, GREEN)
ALL_SERVICES = (YELLOW, GREEN, FHV)
SERVICES_BY_NAME = {service.name: service for service in ALL_SERVICES}

# Display names for meter vendor IDs and rate codes.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
    4: "Unknown",
}
RATE_NAMES = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group",
}

_TEXT_COLUMNS = ("store_and_fwd_flag", "dispatching_base_num", "affiliated_base_number")
_INTEGER_COLUMNS = ("passenger_count", "payment_type", "trip_type", "sr_flag")


@dataclass(frozen=True)
class TypeMapping:
    """The SQL type to load for each category of source column. The category is inferred from the column name."""

    ids: str = "bigint"
    integers: str = "bigint"
    numbers: str = "double"

    def of(self, column: str) -> str:
        name = column.lower()
        if name.endswith("datetime"):
            return "timestamp_ntz"
        if name in _TEXT_COLUMNS:
            return "string"
        if name.endswith("id"):
            return self.ids
        return self.integers if name in _INTEGER_COLUMNS else self.numbers

    def schema(self, columns: tuple[str, ...] | list[str]) -> Schema:
        return {column: self.of(column) for column in columns}


STANDARD_TYPES = TypeMapping()
