"""Tests for the CLI commands, run in the test SparkSession."""

import pytest

from cabstand import cli
from cabstand.periods import Month
from cabstand.services import GREEN
from cabstand.session import clone_session
from cabstand.sinks.database import URL_SETTING, Database
from cabstand.sinks.warehouse import Warehouse
from tests.support import (
    assert_rows,
    write_monthly_csv,
    write_monthly_parquet,
    make_yellow_line,
)


def run(spark, command):
    args = cli.parse_arguments(command.split())
    args.run(spark, args)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in cli.get_dataset_queries().values())


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    run(spark, f"query distinct_vendors --data {data_dir} --output {tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").columns == ["vendorid"]


@pytest.mark.parametrize(
    "command", ["etl", "elt --lake {}/lake", "convert --destination {}/parquet"]
)
def test_load_commands_populate_namespace(spark, warehouse, tmp_path, command):
    write_monthly_csv(tmp_path, Month(2019, 1), make_yellow_line())
    source_args = (
        f"--source {tmp_path} --services yellow --first 2019-01 --last 2019-02"
    )
    run(
        spark,
        f"{command.format(tmp_path)} {source_args} --namespace {warehouse.namespace}",
    )
    assert warehouse.table("yellow_tripdata").read().count() == 1


def test_builds_star_schema_end_to_end_from_csv(spark, warehouse, tmp_path):
    raw_namespace = Warehouse.scratch(spark, "raw").namespace
    write_monthly_csv(
        tmp_path, Month(2019, 1), make_yellow_line(), make_yellow_line(pulocationid=2)
    )
    seeds = {
        "taxi_zone_lookup": 'LocationID,Borough,Zone,service_zone\n1,"North","NA",Inner\n2,North,N/A,\n',
        "payment_type_lookup": "payment_type,description\n1,Card\n",
    }
    for lookup, text in seeds.items():
        (tmp_path / f"{lookup}.csv").write_text(text)
        run(
            spark,
            f"seed {lookup} --source {tmp_path}/{lookup}.csv --null-markers N/A --namespace {raw_namespace}",
        )
    source_args = f"--source {tmp_path} --services yellow green fhv --first 2019-01 --last 2019-01"
    run(
        spark,
        f"convert {source_args} --destination {tmp_path}/parquet --namespace {raw_namespace}",
    )
    mart_args = f"--grain day --namespace {warehouse.namespace}"
    run(
        spark,
        f"star --raw {raw_namespace} --start 2019-01-01 --end 2020-01-01 {mart_args}",
    )
    run(spark, f"compact --table fact_trips {mart_args}")
    run(
        spark,
        f"check --raw {raw_namespace} --start 2019-01-01 --end 2020-01-01 {mart_args}",
    )
    revenue_df = warehouse.table("monthly_revenue_per_location").read()
    assert_rows(
        revenue_df.select("pickup_zone", "total_monthly_trips"),
        [("NA", 1), ("Unknown Zone", 1)],
    )
    assert warehouse.table("fact_trips").scan().columns[-1] == "pickup_date"


def test_database_load_uses_configured_url(spark, tmp_path):
    write_monthly_csv(tmp_path, Month(2019, 1), make_yellow_line())
    database = Database.from_session(spark)
    run(
        clone_session(spark, {URL_SETTING: database.url}),
        f"load-trips --source {tmp_path} --month 2019-01 --table t",
    )
    assert database.count_rows("t") == 1


@pytest.mark.parametrize(
    ("command", "result"),
    [
        (
            "daily --services green --start 2019-05-01 --end 2019-06-01",
            "daily_payments",
        ),
        ("stream upsert --state {}/state --grain day", "current_trips"),
    ],
)
def test_jobs_process_parquet_source_files(
    spark, data_dir, warehouse, tmp_path, command, result
):
    write_monthly_parquet(spark, tmp_path, GREEN, Month(2019, 5), {})
    run(
        spark,
        f"{command.format(tmp_path)} --source {tmp_path} --raw {data_dir} --namespace {warehouse.namespace}",
    )
    assert warehouse.table(result).read().count() == 1


def test_invalid_month_is_a_usage_error():
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            "load-trips --source here --table t --month 2019-13".split()
        )
