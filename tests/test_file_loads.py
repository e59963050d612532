"""Tests for reading and loading monthly files. All input lines, including malformed ones, are synthetic."""

import csv
import gzip
import hashlib
import io
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from cabstand.periods import Month
from cabstand.plans.loading.convert import Converter
from cabstand.plans.loading.first_deliveries import (
    merge_source_files,
    withdraw_source_file,
)
from cabstand.plans.loading.inference import csv_inferred_scan, infer_column_types
from cabstand.plans.loading.monthly import EltLoad, EtlLoad, LoadReport
from cabstand.plans.loading.quarantine import (
    LineCountMismatchError,
    load_with_quarantine,
    reconcile_line_counts,
)
from cabstand.plans.loading.replacing import rebuild_from_files
from cabstand.plans.loading.tolerant import tolerant_scan
from cabstand.services import FHV, GREEN, YELLOW
from cabstand.session import clone_session
from cabstand.sinks.lake import Lake
from cabstand.sinks.partitioning import by_pickup_date
from cabstand.sources import csv_files
from cabstand.sources.archive import write_csv_files
from cabstand.sources.csv_files import count_fields, scan_by_position, scan_fields
from cabstand.sources.monthly_files import (
    NoReadableFilesError,
    find_monthly_files,
    match_monthly_files,
)
from cabstand.sources.parquet_files import parquet_union_by_name, read_monthly_trips
from tests.support import (
    YELLOW_HEADER,
    assert_rows,
    write_monthly_csv,
    make_raw_trips,
    table,
    write_gzip,
    make_yellow_line,
)

JAN, FEB, MAR = (Month(2019, month) for month in (1, 2, 3))


def test_parsed_fields_and_field_counts_match_python_csv_module(spark, tmp_path):
    rng = random.Random(5)
    records = [
        [
            "x",
            *(
                "".join(rng.choices('a ,"\\#é', k=rng.randint(0, 5)))
                for _ in range(rng.randint(0, 5))
            ),
        ]
        for _ in range(400)
    ]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(record)
    lines = buffer.getvalue().splitlines()
    field_counts_df = table(spark, "line string", *((line,) for line in lines)).select(
        count_fields("line")
    )
    assert [row[0] for row in field_counts_df.collect()] == [
        len(record) for record in records
    ]

    write_gzip(tmp_path / "lines.csv.gz", "a,b,c,d", *lines)
    scanned_df = scan_fields(
        spark.read, str(tmp_path / "lines.csv.gz"), list("abcd"), counted=True
    )
    assert_rows(
        scanned_df,
        [
            (*(field or None for field in (record + [""] * 4)[:4]), len(record))
            for record in records
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_scan_returns_same_rows_and_splits_uncompressed_files(
    spark, tmp_path, monkeypatch, line_end
):
    edge_cases = ["   ", "\t", "a,b", ' x ,"unclosed', "#1,2", "é,\\"]
    lines = [
        line
        for number in range(300)
        for line in (f"{number},{number}", edge_cases[number % len(edge_cases)])
    ]
    content = line_end.join(["a,b", *lines, ""]).encode()
    (tmp_path / "yellow_tripdata_2019-01.csv").write_bytes(content)
    (tmp_path / "yellow_tripdata_2019-02.csv.gz").write_bytes(gzip.compress(content))
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "500"})
    files = match_monthly_files(session, str(tmp_path), ["*"])
    small_file_rows = scan_by_position(
        session, files, ["a", "b"], counted=True
    ).collect()
    assert len(small_file_rows) == 2 * len(lines)

    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 0)
    assert_rows(
        scan_by_position(session, files, ["a", "b"], counted=True), small_file_rows
    )
    partition_counts_df = (
        scan_by_position(session, files[:1], ["a", "b"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < len(lines) / 4


def test_large_file_is_restored_as_ordered_parts_with_headers(spark, tmp_path):
    large_file_rows = [(n * n, "big.csv", f"line {n}") for n in range(50)]
    rows = [
        *random.Random(6).sample(large_file_rows, len(large_file_rows)),
        (7, "small.csv", "only"),
        (8, "unlisted.csv", "lost"),
    ]
    headers = {"big.csv": "H1", "small.csv": "H2", "empty.csv": "H3"}
    lines_df = table(spark, "line_id bigint; file_name string; line_text string", *rows)
    write_csv_files(lines_df, headers, str(tmp_path), part_lines=8)

    def read_lines(path):
        return gzip.decompress(path.read_bytes()).decode().splitlines()

    parts = [
        read_lines(path) for path in sorted((tmp_path / "big.csv.gz").rglob("part*.gz"))
    ]
    assert all(part[0] == "H1" and len(part) <= 9 for part in parts)
    assert [line for part in parts for line in part[1:]] == [
        text for _, _, text in large_file_rows
    ]
    assert (
        read_lines(tmp_path / "small.csv.gz"),
        read_lines(tmp_path / "empty.csv.gz"),
    ) == (["H2", "only"], ["H3"])


def test_selects_files_by_month_or_glob_and_logs_missing_files(spark, tmp_path, caplog):
    for name in (
        "yellow_tripdata_2019-01",
        "yellow_tripdata_2021-01",
        "green_tripdata_2019-01",
        "notes",
    ):
        write_gzip(tmp_path / f"{name}.csv.gz", "a")
    monthly_files = find_monthly_files(spark, str(tmp_path), [YELLOW], [JAN, FEB])
    assert [file.name for file in monthly_files] == ["yellow_tripdata_2019-01.csv"]
    assert "yellow_tripdata_2019-02.csv.gz" in caplog.text
    assert (
        match_monthly_files(
            spark, str(tmp_path), ["yellow_*_2019-*", "yellow_*_2020-*"]
        )
        == monthly_files
    )


def test_parquet_union_aligns_columns_by_name_and_widens_types(spark, tmp_path):
    sources = {
        "a": table(spark, "id int; n bigint; code bigint", (1, 2, 3)),
        "b": table(spark, "code string; N double; ID bigint", ("x", 2.5, 2)),
        "c": table(spark, "id int", (3,)),
    }
    for name, df in sources.items():
        df.write.parquet(str(tmp_path / name))
    for order in ("abc", "cba"):
        merged_df = parquet_union_by_name(
            spark, [str(tmp_path / name) for name in order]
        )
        assert dict(merged_df.dtypes) == {
            "id": "bigint",
            "n": "double",
            "code": "string",
        }
        assert_rows(
            merged_df.select("id", "n", "code"),
            [(1, 2.0, "3"), (2, 2.5, "x"), (3, None, None)],
        )


def test_skips_unreadable_parquet_files_and_raises_if_none_are_readable(
    spark, tmp_path, caplog
):
    (tmp_path / "green_tripdata_2019-01.parquet").write_text("this is no Parquet file")
    drifted_df = table(
        spark,
        "pickup_datetime string; PUlocationID double",
        ("2019-01-05 10:00:00", 7.0),
        ("soon", None),
    )
    drifted_df.write.parquet(str(tmp_path / "fhv_tripdata_2019-01.parquet"))
    files = find_monthly_files(spark, str(tmp_path), [GREEN, FHV], [JAN], "parquet")
    result_df = read_monthly_trips(spark, files).select(
        "file_month", "pickup_datetime", "pickup_location_id"
    )
    assert_rows(
        result_df,
        [(JAN.first_day, datetime(2019, 1, 5, 10), 7), (JAN.first_day, None, None)],
    )
    assert "unreadable file: green_tripdata_2019-01.parquet" in caplog.text
    with pytest.raises(NoReadableFilesError):
        read_monthly_trips(spark, files[:1])


def test_landing_preserves_raw_text_and_overwrites_entire_month(spark, tmp_path):
    edge_cases = ["   ", 'a,"unclosed', "h1,h2", "h1,h2", '#\\,"" é\u2028\t ', "1,2"]
    write_gzip(
        tmp_path / "first/yellow_tripdata_2019-01.csv.gz/part-1.gz",
        "h1,h2",
        *edge_cases[:3],
    )
    write_gzip(
        tmp_path / "first/yellow_tripdata_2019-01.csv.gz/part-2.gz",
        "h1,h2",
        *edge_cases[3:],
    )
    write_gzip(tmp_path / "first/yellow_tripdata_2019-02.csv.gz", "header,alone")
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.land(str(tmp_path / "first"), YELLOW, [JAN, FEB])

    def read_landed_parts(month):
        return sorted(
            path.read_bytes().decode()
            for path in Path(lake.location(YELLOW, [month])).glob("part*")
        )

    assert read_landed_parts(JAN) == [
        "\n".join(["h1,h2", *part, ""]) for part in (edge_cases[:3], edge_cases[3:])
    ]
    assert_rows(
        lake.read_lines([YELLOW, GREEN]).select("period", "line_text"),
        [("2019-01", line) for line in edge_cases],
    )

    write_gzip(tmp_path / "second/yellow_tripdata_2019-01.csv.gz", "h1,h2", "3,4")
    lake.land(str(tmp_path / "second"), YELLOW, [JAN])
    assert (read_landed_parts(JAN), read_landed_parts(FEB)) == (
        ["h1,h2\n3,4\n"],
        ["header,alone\n"],
    )


def test_landing_preserves_line_order(spark, tmp_path):
    lines = [str(number) for number in random.Random(7).sample(range(20_000), 20_000)]
    for month in (JAN, FEB):
        write_gzip(
            tmp_path / "inbox" / YELLOW.file_name(month, "csv.gz"), "header", *lines
        )
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.land(str(tmp_path / "inbox"), YELLOW, [JAN, FEB])
    for month in (JAN, FEB):
        (part_path,) = Path(lake.location(YELLOW, [month])).glob("part*")
        assert part_path.read_text().splitlines() == ["header", *lines]


@pytest.fixture(params=["etl", "elt"])
def load(request, warehouse, tmp_path):
    if request.param == "etl":
        return EtlLoad(warehouse, str(tmp_path))
    return EltLoad(
        warehouse, str(tmp_path), Lake(warehouse.spark, str(tmp_path / "lake"))
    )


@pytest.mark.parametrize("how", ["month by month", "backfill"])
def test_loads_each_trip_from_its_first_valid_file(load, tmp_path, how):
    write_monthly_csv(
        tmp_path, JAN, make_yellow_line(vendorid=1), make_yellow_line(vendorid=1)
    )
    write_monthly_csv(
        tmp_path, FEB, make_yellow_line(vendorid=2), make_yellow_line(extra="lots")
    )
    write_monthly_csv(
        tmp_path, MAR, make_yellow_line(vendorid=1), make_yellow_line(vendorid=2)
    )
    if how == "backfill":
        report = load.backfill(YELLOW, JAN, Month(2019, 4))
        assert report == LoadReport(
            [YELLOW.file_name(JAN), YELLOW.file_name(MAR)], {YELLOW.file_name(FEB): 1}
        )
        assert load.backfill(YELLOW, JAN, MAR) == LoadReport([], report.refused)
    else:
        for month in (1, 2, 3, 1):
            load.load_month(YELLOW, 2019, month)
    expected = [("1", YELLOW.file_name(JAN))] * 2 + [("2", YELLOW.file_name(MAR))]
    assert_rows(load.target(YELLOW).read().select("vendorid", "filename"), expected)


def test_etl_and_elt_differ_on_amended_fares_and_ragged_lines(load, tmp_path):
    write_monthly_csv(tmp_path, JAN, make_yellow_line(fare_amount="70.00"))
    write_monthly_csv(
        tmp_path,
        FEB,
        make_yellow_line(fare_amount="70"),
        make_yellow_line(fare_amount="71"),
    )
    write_monthly_csv(
        tmp_path, MAR, make_yellow_line(vendorid=5, fare_amount=5) + ",surplus", "6"
    )
    load.backfill(YELLOW, JAN, MAR)
    target_df = load.target(YELLOW).read()
    row_id = target_df.filter("fare_amount = 70").first().unique_row_id
    natural_key = "12019-01-05 10:00:002019-01-05 10:10:0012"
    if isinstance(load, EtlLoad):
        assert_rows(target_df.select("fare_amount"), [(70,), (71,)])
        assert row_id == hashlib.md5(f"{natural_key}700.9".encode()).hexdigest()
    else:
        assert_rows(target_df.select("fare_amount"), [(70,), (5,), (None,)])
        assert row_id == hashlib.md5(natural_key.encode()).digest()
        assert all(
            column.description
            for column in load.spark.catalog.listColumns(load.target(YELLOW).name)
        )


def test_deduplicates_by_hash_when_single_timestamp_switches_columns(load, tmp_path):
    timestamp = "2019-01-05 10:00:00"
    pickup_only = {"tpep_pickup_datetime": timestamp, "tpep_dropoff_datetime": ""}
    dropoff_only = {"tpep_pickup_datetime": "", "tpep_dropoff_datetime": timestamp}
    write_monthly_csv(
        tmp_path,
        JAN,
        make_yellow_line(vendorid=1, **pickup_only),
        make_yellow_line(vendorid=2, **dropoff_only),
    )
    write_monthly_csv(tmp_path, FEB, make_yellow_line(vendorid=1, **dropoff_only))
    write_monthly_csv(tmp_path, MAR, make_yellow_line(vendorid=2, **pickup_only))
    for month in (1, 2, 3):
        load.load_month(YELLOW, 2019, month)
    assert load.target(YELLOW).read().count() == 2


def test_conversion_skips_completed_months_and_reprocesses_incomplete_months(
    spark, warehouse, tmp_path
):
    converter = Converter(spark, str(tmp_path), str(tmp_path / "parquet"))
    write_monthly_csv(tmp_path, JAN, make_yellow_line(vendorid=1), YELLOW_HEADER)
    write_monthly_csv(tmp_path, FEB, make_yellow_line(vendorid=2))
    write_monthly_csv(tmp_path, MAR)
    assert converter.convert(YELLOW, [JAN]) == [JAN]
    table(spark, "vendorid bigint", (99,)).write.parquet(
        str(tmp_path / "parquet/yellow/file_month=2019-02-01")
    )
    assert converter.replace_raw_table(warehouse, YELLOW).count() == 2

    assert converter.convert(YELLOW, [JAN, FEB, MAR]) == [FEB, MAR]
    assert converter.convert(YELLOW, [JAN, FEB, MAR]) == []
    raw_df = converter.replace_raw_table(warehouse, YELLOW).select(
        "file_month", "vendorid"
    )
    assert_rows(
        raw_df, [(date(2019, 1, 1), 1), (date(2019, 1, 1), None), (date(2019, 2, 1), 2)]
    )


def test_tolerant_scan_isolates_failures_per_file(spark, tmp_path):
    write_monthly_csv(
        tmp_path,
        JAN,
        make_yellow_line(),
        make_yellow_line(tpep_pickup_datetime="soon"),
        "1",
    )
    write_monthly_csv(tmp_path, FEB, make_yellow_line(), make_yellow_line() + ",")
    truncated_path = write_monthly_csv(
        tmp_path, MAR, *(make_yellow_line(fare_amount=n) for n in range(60_000))
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-1000])
    (tmp_path / "fhv_tripdata_2019-01.csv.gz").write_text("this is no gzip file")
    write_gzip(tmp_path / "fhv_tripdata_2019-02.csv.gz", "dispatching_base_num", "B1")

    result = tolerant_scan(spark, str(tmp_path), [YELLOW, FHV], [JAN, FEB, MAR])
    assert result.status_report().collect() == [
        ("yellow", "2019-01", "loaded", 1, 2, False),
        ("yellow", "2019-02", "unreadable", None, None, False),
        ("yellow", "2019-03", "unreadable", None, None, True),
        ("fhv", "2019-01", "unreadable", None, None, False),
        ("fhv", "2019-02", "loaded", 0, 1, False),
        ("fhv", "2019-03", "missing", None, None, True),
    ]
    assert result.trips.count() == 1
    with pytest.raises(NoReadableFilesError, match="2019-03"):
        result.require_every_month()


def test_single_value_can_determine_inferred_column_type(spark, tmp_path):
    lines = [
        "Whole,Half,When,Mixed,Padded,Empty",
        "1,1,2019-03-10 02:30:00,1,1",
        '-2,1.0,,2019-01-01 00:00:00, 1,"",x',
    ]
    write_gzip(tmp_path / "fhv_tripdata_2019-01.csv.gz", *lines)
    (file,) = find_monthly_files(spark, str(tmp_path), [FHV], [JAN])
    inferred_types = [
        row.inferred_type
        for row in infer_column_types(spark, [file]).orderBy("ordinal").collect()
    ]
    assert inferred_types == [
        "bigint",
        "double",
        "timestamp",
        "string",
        "string",
        "string",
    ]
    scanned_df = csv_inferred_scan(spark, file).select("whole", "when", "padded")
    assert_rows(scanned_df, [(1, datetime(2019, 3, 10, 2, 30), "1"), (-2, None, " 1")])


def test_every_line_is_either_loaded_or_quarantined(spark, warehouse, tmp_path):
    files_df = table(
        spark,
        "file_name string; service string; header_line string",
        ("a", "fhv", "SR_Flag,dispatching_base_num,toll"),
        ("b", "fhv", "toll,sr_flag"),
        ("c", "green", "VendorID"),
    )
    lines = [
        ("a", '1.0,"x, ""y""",'),
        ("a", "no,x,no"),
        ("b", "no,no"),
        ("b", "no"),
        ("b", "1,1,"),
        ("z", "?"),
    ]
    lines_df = table(
        spark,
        "line_id bigint; file_name string; line_text string",
        *((n, *line) for n, line in enumerate(lines)),
    )
    result = load_with_quarantine(
        warehouse, files_df, lines_df, str(tmp_path / "sorted")
    )
    assert_rows(result.loaded["fhv"], [(0, "a", 1, 'x, "y"', None)])
    assert_rows(result.loaded["green"], [])
    assert result.quarantined.orderBy("line_id").collect() == [
        (1, "a", "bad_value", "sr_flag", "no,x,no"),
        (2, "b", "bad_value", "toll", "no,no"),
        (3, "b", "too_few_fields", None, "no"),
        (4, "b", "too_many_fields", None, "1,1,"),
    ]
    with pytest.raises(LineCountMismatchError, match="'z': 1"):
        reconcile_line_counts(lines_df, result)


def test_glob_table_maps_columns_of_new_files_by_their_own_headers(warehouse, tmp_path):
    write_gzip(tmp_path / "a_1.csv.gz", "ID,Name", "1,x", "  ", "ID,Name")
    warehouse.external_glob_table(
        "lake", {"id": "bigint", "name": "string"}, str(tmp_path), ["a_*", "b_*"]
    )
    initial_rows = [(1, "x"), (None, None), (None, "Name")]
    assert_rows(warehouse.read_glob_table("lake").drop("file_path"), initial_rows)
    (tmp_path / "b_1.csv").write_text(
        '\ufeffother,"NAME",id\r\n0,"y, ""z""",2.0,surplus\r\n'
    )
    (tmp_path / "b_2.csv").write_text("id\n3")
    (tmp_path / "c_1.csv").write_text("id\n4")
    assert_rows(
        warehouse.read_glob_table("lake").drop("file_path"),
        [*initial_rows, (2, 'y, "z"'), (3, None)],
    )


def test_failed_rebuild_preserves_previous_table(spark, warehouse, tmp_path):
    write_monthly_csv(tmp_path, JAN, make_yellow_line(ratecodeid="x"))
    write_monthly_csv(
        tmp_path, FEB, make_yellow_line(), make_yellow_line(tip_amount="none")
    )
    valid_file, invalid_file = find_monthly_files(
        spark, str(tmp_path), [YELLOW], [JAN, FEB]
    )
    target = warehouse.table("trips")
    assert not rebuild_from_files(target, [invalid_file]) and not target.exists()
    assert rebuild_from_files(target, [valid_file]) and not rebuild_from_files(
        target, [valid_file, invalid_file]
    )
    assert_rows(target.read().select("ratecodeid"), [("x",)])


def test_file_withdrawal_restores_later_duplicates_and_recovers_from_interruption(
    spark, warehouse, stopping
):
    def make_record(month, day, total):
        pickup = day and f"2019-01-0{day} 10:00:00"
        return {
            "file_month": month.first_day,
            "pickup_datetime": pickup,
            "total_amount": total,
        }

    records = [
        make_record(JAN, 1, 1),
        make_record(FEB, 1, 2),
        make_record(MAR, 1, 3),
        make_record(MAR, 1, 3),
        make_record(JAN, None, 4),
        make_record(MAR, 2, 5),
    ]
    source_df = make_raw_trips(spark, YELLOW, *records)
    target = warehouse.table("trips", by_pickup_date(YELLOW.pickup))
    merge_source_files(target, YELLOW, source_df)
    unaffected_files = target.read_periods([date(2019, 1, 2)]).inputFiles()
    withdraw_source_file(target, YELLOW, source_df, FEB)
    with stopping(2):
        withdraw_source_file(target, YELLOW, source_df, JAN)
    withdraw_source_file(target, YELLOW, source_df, JAN)
    merge_source_files(target, YELLOW, source_df)
    assert_rows(
        target.read().select("total_amount", "restored"),
        [(3, True), (3, True), (5, False)],
    )
    assert target.read_periods([date(2019, 1, 2)]).inputFiles() == unaffected_files
