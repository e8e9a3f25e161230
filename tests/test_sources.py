from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterflow import schemas
from meterflow.jobs.screening import screen_readings
from meterflow.plans import readings as plans
from meterflow.sources.channels import load_readings
from meterflow.sources.files import ParquetCatalog
from tests.builders import at, make_df, reading, collect_sorted, write_tables
from tests.compare import assert_same_rows


def test_channel_tables_are_cast_to_declared_schema(spark):
    float_table = pa.table(
        {"METER_ID": [1, 2], "TS": [at("10:00")] * 2, "QTY": [0.5, float("nan")]}
    )
    string_table = pa.table(
        {"meter_id": [3, 4], "ts": [at("10:00")] * 2, "qty": ["1.25", ""]}
    )
    channels = {
        "kwh_imp": spark.createDataFrame(
            float_table, "METER_ID long, TS timestamp_ntz, QTY double"
        ),
        "kwh_exp": spark.createDataFrame(
            string_table, "meter_id long, ts timestamp_ntz, qty string"
        ),
    }
    readings_df = load_readings(channels)
    assert readings_df.schema.simpleString() == schemas.READINGS.simpleString()
    expected = [(1, Decimal("0.5")), (2, None), (3, Decimal("1.25")), (4, None)]
    assert collect_sorted(readings_df, "meter_id", "qty") == expected


def test_load_readings_rejects_missing_columns_and_unknown_channels(spark):
    missing_phase_df = make_df(spark, schemas.ENERGY_CHANNEL, [])
    with pytest.raises(
        schemas.MissingColumnsError, match="channel v lacks the columns phase"
    ):
        load_readings({"v": missing_phase_df})
    with pytest.raises(ValueError, match="unknown channel"):
        load_readings({"gas": missing_phase_df})


def test_catalog_reads_partitioned_tables(spark, tiny_dir, tmp_path):
    unpartitioned_catalog = ParquetCatalog(spark, tiny_dir)
    for name in ("energy_readings", "phase_readings"):
        df = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        df.write.partitionBy("channel").parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        ParquetCatalog(spark, tmp_path, verify=True).readings,
        unpartitioned_catalog.readings,
    )


def test_readings_output_is_partitioned_by_channel(spark, tiny_dir, tmp_path):
    plans.load_readings(spark, tiny_dir, out_dir=tmp_path)
    partition_dirs = {path.name for path in (tmp_path / "readings").glob("channel=*")}
    assert partition_dirs == {f"channel={name}" for name in schemas.CHANNELS}


def test_malformed_meter_list_lines_are_quarantined(spark, tmp_path):
    # Synthetic input that deliberately includes malformed lines.
    lines = ["007", " 7\r", "", "\t", "seven", "7,8", "-7"]
    data_dir = write_tables(
        tmp_path / "in", meter_list=[(line,) for line in lines], roster=[(1, 7)]
    )
    assert collect_sorted(plans.read_meter_list(spark, data_dir, out_dir=tmp_path)) == [
        (7, 2, False, True)
    ]
    rejected_df = spark.read.text(str(tmp_path / "rejected_lines"))
    assert collect_sorted(rejected_df) == [("-7",), ("7,8",), ("seven",)]


def test_first_line_with_byte_order_mark_is_treated_as_malformed(spark, tmp_path):
    data_dir = write_tables(tmp_path, meter_list=[("\N{BYTE ORDER MARK}7",), ("8",)])
    assert collect_sorted(plans.read_meter_list(spark, data_dir), "meter_id") == [(8,)]


def test_extract_filters_by_meter_list_file_and_time_range(spark, tmp_path):
    timestamps = ["09:59:59", "10:00", "11:00", "11:00:01"]
    readings = [
        reading(meter_id, ts, "v_b") for meter_id in (1, 2) for ts in timestamps
    ]
    (tmp_path / "list.txt").write_bytes(b"1\r\n01\r\n3")
    extract_df = plans.extract_listed_meters(
        spark,
        write_tables(tmp_path / "in", readings),
        list_file=str(tmp_path / "list.txt"),
        first="2023-06-01 10.00",
        last="2023-06-01 11:00",
    )
    assert collect_sorted(extract_df, "meter_id", "ts") == [
        (1, at("10:00")),
        (1, at("11:00")),
    ]


def test_lookup_returns_all_readings_at_exact_timestamp(spark, tmp_path):
    readings = [
        reading(5, ts, "kwh_imp", "1.50") for ts in ("10:00", "10:00", "10:00:01")
    ]
    data_dir = write_tables(tmp_path, readings)
    result_df = plans.lookup_reading(
        spark, data_dir, meter_id=5, start_date="2023-06-01 10.00"
    )
    assert collect_sorted(result_df) == [("01/06/2023 10:00", "1.5", 5)] * 2
    assert plans.lookup_reading(
        spark, data_dir, meter_id=6, start_date="2023-06-01 10:00"
    ).isEmpty()


def test_union_of_clean_and_quarantined_readings_equals_input(
    spark, awkward_dir, tmp_path
):
    catalog = ParquetCatalog(spark, awkward_dir)
    screened = screen_readings(
        catalog.readings, catalog.meter_points, at("12:22"), f"{tmp_path}/out"
    )
    combined_df = screened.clean.union(screened.quarantine.drop("reason"))
    assert_same_rows(combined_df, catalog.readings.drop("received_at"))


def test_ordered_readings_are_globally_sorted_across_files(
    spark, awkward_dir, tmp_path, large_fleet
):
    plans.order_readings(spark, awkward_dir, out_dir=tmp_path)
    files = sorted((tmp_path / "ordered_readings").glob("*.parquet"))
    assert len(files) > 1
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["meter_id"], row["channel"], row["seq"]) for row in rows]
    assert sort_keys == sorted(sort_keys)
