"""Staging models defined as persistent warehouse views, so later sessions can query them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstand.functions.casts import lenient_cast_sql, strict_cast_sql
from cabstand.functions.money import AMOUNT_TYPE, to_amount_sql
from cabstand.periods import REPORTING_YEARS, TimeWindow
from cabstand.plans.star.models import STAGED_SCHEMA, YELLOW_CONSTANTS
from cabstand.services import FHV, YELLOW, Service
from cabstand.sinks.warehouse import Warehouse
from cabstand.sources.dataset import Dataset
from cabstand.sources.trips import LENIENT_COLUMNS, standardize_column_names
from cabstand.sqltext import quote_name, quote_text


def staging_view_name(service: Service) -> str:
    return f"stg_{service.table}"


def define_staging_view(
    warehouse: Warehouse,
    data: Dataset,
    service: Service,
    window: TimeWindow = REPORTING_YEARS,
) -> DataFrame:
    """Create the ``stg_<service>_tripdata`` view, which always reflects the service's current raw table.

    Taxi views return the same rows and columns as ``stage_taxi_trips``. The for-hire view drops rows with a null
    dispatching base and leaves the rest unchanged.
    """
    raw_table = data.sql_name(service.table)
    if service == FHV:
        query = f"SELECT {', '.join(FHV.columns)} FROM {raw_table} WHERE dispatching_base_num IS NOT NULL"
    else:
        query = f"""
        SELECT * FROM (SELECT {", ".join(_staging_select_exprs(data.table(service.table), service))} FROM {raw_table})
        WHERE vendor_id IS NOT NULL
        AND pickup_datetime >= TIMESTAMP_NTZ'{window.start}' AND pickup_datetime < TIMESTAMP_NTZ'{window.end}'
        """
    return warehouse.define_view(staging_view_name(service), query)


def _staging_select_exprs(raw_df: DataFrame, service: Service) -> list[str]:
    source_columns = dict(
        zip(standardize_column_names(raw_df, service).columns, raw_df.dtypes)
    )
    constants = {
        "service_type": quote_text(service.name),
        **(YELLOW_CONSTANTS if service == YELLOW else {}),
    }

    def build_cast_expr(name: str, target_type: str) -> str:
        if name in constants or name not in source_columns:
            return f"CAST({constants.get(name, 'NULL')} AS {target_type})"
        column, source_type = source_columns[name]
        if name in LENIENT_COLUMNS:
            return lenient_cast_sql(quote_name(column), source_type, target_type)
        return (
            to_amount_sql(column)
            if target_type == AMOUNT_TYPE
            else strict_cast_sql(column, source_type, target_type)
        )

    return [
        f"{build_cast_expr(name, target_type)} AS {name}"
        for name, target_type in STAGED_SCHEMA.items()
    ]
