"""Streaming jobs: results equal the same computation over the whole table, whatever the batch
sizes, and a stop and restart midway neither loses nor repeats anything."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tarmac.streaming import flights as stream_flights
from tarmac.streaming import readings as stream_readings
from tests.compare import assert_same_rows
from tests.conftest import duck_connection



def land_in_parts(source_dir: str, target_dir: str, name: str, parts: int, first: int | None = None) -> None:
    """Copy table ``name`` into ``target_dir/name.parquet/`` as ``parts`` files in stored order
    (only the first ``first`` of them when given), one file after another."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet"))
    folder = os.path.join(target_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if first is None else first):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


@pytest.fixture
def landed(tmp_path, tables_dir):
    return str(tmp_path / "landed")


def test_origin_totals_match_whole_table_across_batches_and_restart(spark, tables_dir, duck, landed, tmp_path):
    out = str(tmp_path / "out")
    land_in_parts(tables_dir, landed, "flights", 5, first=2)
    stream_flights.stream_origin_delay_totals(spark, landed, out, max_files=1)
    land_in_parts(tables_dir, landed, "flights", 5)
    got = stream_flights.stream_origin_delay_totals(spark, landed, out, max_files=1)
    assert_same_rows(got, duck.sql(stream_flights.STREAM_ORIGIN_DELAY_TOTALS_SQL).fetchall())


@pytest.mark.parametrize("parts", [1, 4])
@pytest.mark.parametrize("tables", ["tables_dir", "odd_dir"])
def test_reading_streams_match_the_whole_table(spark, request, tmp_path, tables, parts):
    """In one batch or four, in landing order or not, with a stop and restart midway."""
    source, landed = request.getfixturevalue(tables), str(tmp_path / "landed")
    hourly, seen = str(tmp_path / "hourly"), str(tmp_path / "seen")
    for first in (parts // 2, parts):
        if first:
            land_in_parts(source, landed, "sensor_reports", parts, first=first)
            volume = stream_readings.stream_site_hourly_volume(spark, landed, hourly, max_files=1)
            once = stream_readings.stream_readings_dedup(spark, landed, seen, max_files=1)
    con = duck_connection(source)
    assert_same_rows(volume, con.sql(stream_readings.STREAM_SITE_HOURLY_VOLUME_SQL).fetchall())
    keys = once.select("site", "report_date", "slot", "ingested_at")
    assert_same_rows(keys, con.sql(stream_readings.STREAM_READINGS_DEDUP_KEYS_SQL).fetchall())
    assert spark.read.parquet(f"{hourly}/late").count() > 0


def test_reading_stamped_in_the_future_does_not_drop_later_ones(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa

    fields = [
        "site_name", "report_date", "time_period_ending", "time_interval", "count_0_520_cm",
        "count_521_660_cm", "count_661_1160_cm", "count_over_1160_cm", "total_volume", "avg_mph",
        "spare_1", "spare_2", "source_file",
    ]

    def reading(day, slot_end, total, landed):
        # Made-up readings: one site, bands 1/1/1/total-3, speed 50.
        values = ["9/1", f"{day}T00:00:00", slot_end, "3", "1", "1", "1", str(total - 3), str(total), "50", None, None, "f"]
        return dict(zip(fields, values), ingested_at=landed)

    batches = [
        [reading("2031-05-01", "00:59:00", 10, dt.datetime(2020, 1, 1, 1))],
        [reading("2020-01-01", "00:59:00", 20, dt.datetime(2020, 1, 1, 2)),
         reading("2020-01-01", "00:44:00", 30, dt.datetime(2020, 1, 1, 3))],
    ]
    folder = tmp_path / "tables" / "sensor_reports.parquet"
    folder.mkdir(parents=True)
    schema = pa.schema([(f, pa.string()) for f in fields] + [("ingested_at", pa.timestamp("us"))])
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), folder / f"part-{i:05d}.parquet")
    got = stream_readings.stream_site_hourly_volume(
        spark, str(tmp_path / "tables"), str(tmp_path / "out"), max_files=1
    )
    assert_same_rows(
        got,
        [("9/1", dt.datetime(2031, 5, 1, 0), 10, 1), ("9/1", dt.datetime(2020, 1, 1, 0), 50, 2)],
    )
