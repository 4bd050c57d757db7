"""The CSV line parser agrees with a plain character-by-character parser."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tarmac.schema import FLIGHT_COLUMNS, FLIGHT_FIELDS
from tarmac.sources.flight_tables import load_flights_from_lines, read_quarantine
from tarmac.sources.raw_lines import FLIGHT_HEADER, parse_flight_lines, valid_flights, quarantined_lines

from compare import same_rows


def split_csv(text: str):
    """Split one CSV line; returns a list of (text, quoted) or None when quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i < n and text[i] != ",":
                return None
        else:
            j = i
            while j < n and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            fields.append((text[i:j], False))
            i = j
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append(("", False))
            return fields


def brute_force(rows):
    """Expected valid rows: the rules applied line by line in plain Python."""
    by_file = {}
    for file_name, line_no, line in rows:
        by_file.setdefault(file_name, []).append((line_no, line[:-1] if line.endswith("\r") else line))
    out = []
    for file_name, lines in by_file.items():
        lines.sort()
        header = dict(lines).get(1)
        if header != FLIGHT_HEADER:
            continue
        for line_no, text in lines:
            if line_no == 1 or text == "":
                continue
            fields = split_csv(text)
            if fields is None or len(fields) != len(FLIGHT_FIELDS):
                continue
            values, ok = [], True
            for (name, kind), (val, quoted) in zip(FLIGHT_FIELDS, fields):
                if kind == "int":
                    if val in ("NA", ""):
                        values.append(None)
                    elif (val.lstrip("-").isdigit() and val.count("-") <= 1 and not val.startswith("--")
                          and (val[0] == "-" or val[0].isdigit()) and -2**31 <= int(val) < 2**31
                          and val.isascii()):
                        values.append(int(val))
                    else:
                        ok = False
                        break
                else:
                    values.append(val if quoted else (None if val in ("NA", "") else val))
            if ok:
                out.append((*values, file_name, line_no))
    return out


@pytest.mark.parametrize("folder_fixture", ["sample_dir", "mid_dir", "odd_dir"])
def test_parse_matches_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    path = os.path.join(folder, "ontime_csv.parquet")
    table = pq.read_table(path).to_pylist()
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in table]
    lines = spark.read.parquet(path)
    got = [tuple(r) for r in valid_flights(parse_flight_lines(lines)).collect()]
    problem = same_rows(got, brute_force(rows))
    assert problem is None, problem


def test_quarantine_reasons(spark):
    # Made-up deliveries for the test: one good file, one with a swapped header.
    good = ",".join(["2019", "1", "2", "3", "900", "900", "1100", "1100", '"X,Y"', "7", '""', "1", "2", "3",
                     "4", "5", "LAS", "JFK", "100", "1", "2", "0", "NA", "0", "NA", "NA", "NA", "NA", "NA"])
    swapped = FLIGHT_HEADER.replace("TaxiIn,TaxiOut", "TaxiOut,TaxiIn")
    rows = [
        ("a.csv", 1, FLIGHT_HEADER + "\r"),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, " " + good),
        ("a.csv", 5, good + ",1"),
        ("a.csv", 6, FLIGHT_HEADER),
        ("a.csv", 7, good.replace("900", "99999999999", 1)),
        ("a.csv", 8, good.replace('"X,Y"', '"X"Y')),
        ("b.csv", 1, swapped),
        ("b.csv", 2, good),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = parse_flight_lines(lines).cache()
    valid = valid_flights(parsed).collect()
    assert [(r.file_name, r.line_no) for r in valid] == [("a.csv", 2)]
    row = valid[0]
    assert row.UniqueCarrier == "X,Y" and row.TailNum == "" and row.CancellationCode is None
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantined_lines(parsed).collect()}
    assert reasons == {
        ("a.csv", 4): "bad_integer",
        ("a.csv", 5): "wrong_field_count",
        ("a.csv", 6): "repeated_header",
        ("a.csv", 7): "bad_integer",
        ("a.csv", 8): "malformed_quoting",
        ("b.csv", 1): "file_header_mismatch",
        ("b.csv", 2): "file_header_mismatch",
    }
    assert len(FLIGHT_COLUMNS) == 29


def test_written_parse_splits_into_flights_and_quarantine(spark, mid_dir):
    import tempfile

    lines = spark.read.parquet(os.path.join(mid_dir, "ontime_csv.parquet"))
    path = tempfile.mkdtemp(prefix="parsed-") + "/t"
    flights = load_flights_from_lines(spark, lines, path)
    quarantine = read_quarantine(spark, path)
    assert flights.count() + quarantine.count() == lines.where("regexp_replace(line, '\\r$', '') <> ''").count() - (
        lines.where("line_no = 1").count() - quarantine.where("line_no = 1").count())


def test_only_one_trailing_carriage_return_is_dropped(spark):
    line = ",".join(["1"] * len(FLIGHT_FIELDS))  # a made-up line
    rows = [("a", 1, FLIGHT_HEADER), ("a", 2, line + "\r"), ("a", 3, line + "\r\r")]
    parsed = parse_flight_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert [r.line_no for r in valid_flights(parsed).collect()] == [2]
    assert [(r.line_no, r.reason) for r in quarantined_lines(parsed).collect()] == [(3, "bad_integer")]
