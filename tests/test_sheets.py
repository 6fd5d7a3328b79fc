"""Spreadsheet grids: header promotion, offsets, padding and day serials,
checked against a plain-Python reading of the same grid."""

from __future__ import annotations

import datetime as dt

from facetline.sources.sheets import sheet_layout, sheet_to_table
from facetline.functions.timefn import serial_to_timestamp

GRID_SCHEMA = "sheet string, row_no bigint, cells array<string>"

COLUMNS = {"Name": ("name", "string"), "Joined": ("joined", "serial_date"),
           "Score": ("score", "int"), "Seen": ("seen", "serial_timestamp")}


def brute_table(rows):
    """Reference reading: skip empty rows, first non-empty row is the header,
    cut the left offset, pad or cut to the header's width, '' is None."""
    out = []
    sheets = sorted({r[0] for r in rows})
    for sheet in sheets:
        body = sorted((r for r in rows if r[0] == sheet), key=lambda r: r[1])
        body = [(n, [c if c and c.strip() else None for c in cells]) for _, n, cells in body]
        body = [(n, cells) for n, cells in body if any(c is not None for c in cells)]
        left = min(next(i for i, c in enumerate(cells) if c is not None) for _, cells in body)
        header = [c.strip() if c else None for c in body[0][1][left:]]
        while header and header[-1] is None:
            header.pop()
        for n, cells in body[1:]:
            cells = cells[left:left + len(header)]
            cells += [None] * (len(header) - len(cells))
            out.append((sheet, n, dict(zip(header, cells))))
    return out


def serial_day(d: dt.date) -> str:
    return str((d - dt.date(1899, 12, 30)).days)


def test_grid_reads_like_brute_force(spark):
    rows = [
        # Made-up sheets: empty rows on top, an empty left column, a short row,
        # a blank row, a stray cell past the header, text in a number column.
        ("staff", 1, []),
        ("staff", 2, ["", "", ""]),
        ("staff", 3, ["", "Name", "Joined", "Score", "Seen"]),
        ("staff", 4, ["", "An", serial_day(dt.date(2024, 1, 5)), "7", "45296.75"]),
        ("staff", 5, ["", "Bình", serial_day(dt.date(2023, 12, 31))]),
        ("staff", 6, ["", "", "", ""]),
        ("staff", 7, ["", "Chi", "", "abc", "", "stray"]),
        ("shop", 1, ["Name", "Score"]),
        ("shop", 2, ["Dũng", "12"]),
        ("shop", 3, ["  ", "3"]),
    ]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    got = {(r["_sheet"], r["_row_no"]): r for r in sheet_to_table(grid, COLUMNS).collect()}
    expected = brute_table(rows)
    assert len(got) == len(expected)
    for sheet, n, rec in expected:
        r = got[(sheet, n)]
        assert r["name"] == rec.get("Name")
        score = rec.get("Score")
        assert r["score"] == (int(score) if score and score.isdigit() else None)
        joined = rec.get("Joined")
        assert r["joined"] == (dt.date(1899, 12, 30) + dt.timedelta(days=int(joined)) if joined else None)
    assert got[("staff", 4)]["seen"] == dt.datetime(2024, 1, 5, 18, 0)
    assert got[("staff", 7)]["seen"] is None


def test_duplicate_or_numeric_header_stays_data(spark):
    rows = [
        # Made-up sheets whose first row cannot name columns.
        ("dup", 1, ["Name", "Name"]),
        ("dup", 2, ["x", "y", "z"]),
        ("num", 1, ["2024", "Score"]),
        ("num", 2, ["a"]),
    ]
    grid = spark.createDataFrame(rows, GRID_SCHEMA)
    layout = {r["sheet"]: r for r in sheet_layout(grid).collect()}
    assert layout["dup"]["names"] == ["col_1", "col_2", "col_3"]
    assert layout["num"]["names"] == ["col_1", "col_2"]
    t = sheet_to_table(grid, {"col_1": ("a", "string"), "col_2": ("b", "string")})
    got = sorted((r["_sheet"], r["_row_no"], r["a"], r["b"]) for r in t.collect())
    assert got == [("dup", 1, "Name", "Name"), ("dup", 2, "x", "y"), ("num", 1, "2024", "Score"),
                   ("num", 2, "a", None)]


def test_serials_round_half_even_to_the_second(spark):
    base = dt.datetime(1899, 12, 30)
    values = [45000.0, 45000.5, 1.25, 45000 + 0.5 / 86400, 45000 + 1.5 / 86400, 60.0]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(serial_to_timestamp("s", "timestamp_ntz")).collect()]
    for v, g in zip(values, got):
        seconds = round(v * 86400)  # Python rounds half to even as well
        assert g == base + dt.timedelta(seconds=seconds)
