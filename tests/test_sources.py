"""File sources: folder listings, file-name parsing and JSON layouts."""

from __future__ import annotations

import gzip
import json

from tarmac.sources import files
from tests.compare import assert_same_rows


def test_listing_a_folder_parses_landed_names(spark, tmp_path):
    names = [
        "report_1001000_01012019_01012020.json.gz",
        "quality_1001000_01012019_01012020.json.gz",
        "report_daily_8188_31012020_31072020.json",
        "REPORT_1000003_01012019_01012020.JSON.GZ",
        "report_1000005_31022019_01012020.json.gz",
        "readme.txt",
    ]
    for name in names:
        (tmp_path / name).write_bytes(b"x")
    listing = files.list_files(spark, str(tmp_path))
    parsed = files.parse_file_names(listing).select(
        "file_type", "sensor_id", "start_date", "end_date", "compressed", "size_bytes"
    )
    import datetime as dt

    assert_same_rows(
        parsed,
        [
            ("report", 1001000, dt.date(2019, 1, 1), dt.date(2020, 1, 1), True, 1),
            ("quality", 1001000, dt.date(2019, 1, 1), dt.date(2020, 1, 1), True, 1),
            ("report_daily", 8188, dt.date(2020, 1, 31), dt.date(2020, 7, 31), False, 1),
            (None, None, None, None, None, 1),
            ("report", 1000005, None, dt.date(2020, 1, 1), True, 1),
            (None, None, None, None, None, 1),
        ],
    )


def test_json_layouts(spark, tmp_path):
    # Made-up report rows: a one-line array, JSON Lines, an indented array and gzip.
    rows = [{"Site Name": "7001/1", "Total Volume": "12"}, {"Site Name": "7002/1", "Total Volume": "n/a"}]
    (tmp_path / "array.json").write_text(json.dumps(rows))
    (tmp_path / "lines.json").write_text("\n".join(json.dumps(r) for r in rows))
    (tmp_path / "indented.json").write_text(json.dumps(rows, indent=2))
    with gzip.open(tmp_path / "lines.json.gz", "wt") as out:
        out.write("\n".join(json.dumps(r) for r in rows))
    schema = "`Site Name` string, `Total Volume` string"
    expected = [("7001/1", "12"), ("7002/1", "n/a")]
    for name in ["array.json", "lines.json", "lines.json.gz"]:
        assert_same_rows(files.read_json(spark, str(tmp_path / name), schema=schema), expected)
    assert_same_rows(files.read_json(spark, str(tmp_path / "indented.json"), schema=schema, multi_line=True), expected)
    inferred = files.read_json(spark, str(tmp_path / "lines.json"))
    assert sorted(inferred.columns) == ["Site Name", "Total Volume"]


def test_csv_round_trip_keeps_spaces_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a ", 1), (None, None), (" b", 3)], "s string, n int")
    files.write_csv(df, str(tmp_path / "out"))
    back = files.read_csv(spark, str(tmp_path / "out"), schema="s string, n int", header=True)
    assert_same_rows(back, [("a ", 1), (None, None), (" b", 3)])
