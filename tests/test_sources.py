"""Report CSV reading: declared text schema, short and quoted lines, source file names.

The report lines below are made up for the tests."""

from __future__ import annotations

from keelpath.sources.reports import CSV_HEADERS, REPORT_COLUMNS, ingest_report_files, read_report_csv


def test_short_quoted_and_empty_fields(spark, tmp_path):
    path = tmp_path / "ais_20211213_rx00.csv"
    full = ["13/12/2021 02:27:29", "Class A", "219000001", "\"55,2231\"", "14.2", "Moored"] + [""] * 20
    full[12] = '"NAME, WITH COMMA"'
    full[19] = '""'
    lines = [",".join(CSV_HEADERS), ",".join(full), "13/12/2021 02:27:30,Class B,219000002"]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_report_csv(spark, str(tmp_path / "*.csv")).orderBy("report_time").collect()
    assert len(rows) == 2
    assert rows[0]["latitude"] == "55,2231" and rows[0]["name"] == "NAME, WITH COMMA"
    assert rows[0]["destination"] == "" and rows[0]["eta"] is None
    assert rows[1]["mmsi"] == "219000002" and all(rows[1][c] is None for c in REPORT_COLUMNS[3:])
    assert {r["src_file"] for r in rows} == {"ais_20211213_rx00.csv"}


def test_ingest_types_and_partitions(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    lines = [",".join(CSV_HEADERS), "13/12/2021 02:27:29,Class A,002190071,55.1,14.2,x,,8.6,NaN", "junk,,,,"]
    (src / "ais_20211213_rx00.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    table = ingest_report_files(spark, str(src / "*.csv"), str(tmp_path / "fixes"))
    rows = table.orderBy("mmsi").collect()
    assert len(rows) == 2
    assert rows[1]["mmsi"] == 2190071 and rows[1]["cog"] is None and str(rows[1]["day"]) == "2021-12-13"
    assert rows[0]["ts"] is None and rows[0]["day"] is None
