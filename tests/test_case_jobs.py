"""Jobs that write, merge or scan case tables, on small made-up deliveries and the small tables."""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pytest

from tabular_lab.operators.upsert import upsert_cases
from tabular_lab.plans import cases, deliveries


def test_scan_reads_the_first_file_that_exists(spark, tmp_path):
    lines = [("b", 1, "x"), ("a", 1, " id ,diagnosis,"), ("a", 2, '1,"M, say"'), ("a", 3, ""), ("a", 4, "2,,3,4")]
    spark.createDataFrame([(*r, dt.datetime(2025, 1, 1)) for r in lines], "file_name string, line_no long, line string, received_at timestamp").write.parquet(str(tmp_path / "case_files.parquet"))
    found = {(r.line_no, r.position): (r.file_name, r.header, r.value) for r in deliveries.csv_scan(spark, str(tmp_path)).collect()}
    assert {k: v[2] for k, v in found.items()} == {(2, 1): "1", (2, 2): "M, say", (2, 3): None, (4, 1): "2", (4, 2): None, (4, 3): "3"}
    assert found[2, 1][:2] == ("a", " id ")


def test_merged_deliveries_change_nothing_when_merged_again(spark):
    base = spark.createDataFrame([(1, "M"), (2, "B"), (3, "M"), (3, "B"), (4, "M"), (4, "B")], "id long, diagnosis string")
    day = lambda n: dt.datetime(2025, 1, n)
    new = spark.createDataFrame([(2, "M", "f", 2, day(1)), (2, "X", "e", 9, day(1)), (4, "B", "f", 3, day(2)), (5, "B", "g", 2, day(3))], "id long, diagnosis string, file_name string, line_no long, received_at timestamp")
    current, conflicts = upsert_cases(base, new, ["diagnosis"])
    rows = sorted(map(tuple, current.collect()), key=lambda r: r[0])
    assert rows == [(1, "M", None, None), (2, "M", "f", day(1)), (4, "B", "f", day(2)), (5, "B", "g", day(3))]
    assert [r.id for r in conflicts.collect()] == [3]
    assert sorted(map(tuple, upsert_cases(current, new, ["diagnosis"])[0].collect()), key=lambda r: r[0]) == rows


def test_csv_folder_that_lost_rows_is_reported(spark, small, monkeypatch):
    read = cases.read_headed_csv
    monkeypatch.setattr(cases, "read_headed_csv", lambda *asked: read(*asked).limit(3))
    with pytest.raises(ValueError, match="holds 3 rows"):
        cases.csv_sink(spark, small)
