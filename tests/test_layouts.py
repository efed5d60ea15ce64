"""Raw files of any delimiter, layout and field length. Lines are made up unless read from tables."""

import csv

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens import jobs
from ledgerlens import tables as T
from ledgerlens.functions.expressions import NULL_TOKENS, xsum
from ledgerlens.plans import reports as R
from ledgerlens.sources import extracts as X
from ledgerlens.sources import files as S


def split_plainly(line, delimiter):
    return next(csv.reader([line], delimiter=delimiter))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_branch_files_equal_a_plain_reader(spark, tables):
    d = data_dir(tables)
    csv.field_size_limit(10**7)
    files = {r.file_id: r for r in T.branch_files(spark, d).collect()}
    kept = {r.file_id: r for r in S.select_period_files(T.branch_files(spark, d)).collect()}
    text = {(r.file_id, r.line_number): r.line.removesuffix("\r") for r in T.branch_text(spark, d).collect()}
    expected = {}
    for (file, number), line in text.items():
        if file in kept and number > 1 and line:
            delimiter = files[file].delimiter
            header, fields = split_plainly(text[file, 1], delimiter), split_plainly(line, delimiter)
            if len(fields) == len(header):
                expected[file, number] = {T.BRANCH_COLUMNS[h]: None if f in ("", *NULL_TOKENS) else f
                                          for h, f in zip(header, fields, strict=True)}
    found = {(r.file_id, r.line_number): r for r in jobs.union_periods(spark, d).collect()}
    assert found.keys() == expected.keys() and found
    texts = [c for c in T.BRANCH_COLUMNS.values() if c not in T.NUMERIC_COLUMNS + T.WHOLE_NUMBER_COLUMNS]
    for key, row in found.items():
        assert (row.year, row.month) == (kept[key[0]].year, kept[key[0]].month)
        assert {c: row[c] for c in texts} == {c: expected[key].get(c) for c in texts}
        try:
            amount = float(expected[key]["amount"] or "x")
        except ValueError:
            amount = None
        assert row.amount == amount


def test_layout_and_delimiter_do_not_matter(spark, scratch):
    """One file written in two layouts gives the same lines; the long field is a megabyte."""
    long = 'pipe of 1/2"" ; | ' * 60_000
    layouts = {1: (";", ["MANDT", "PRECIO_TOTAL", "DESC_RUBRO", "MEDIDOR"]),
               2: ("\t", ["DESC_RUBRO", "MEDIDOR", "MANDT", "PRECIO_TOTAL"])}
    values = [{"MANDT": "7", "PRECIO_TOTAL": "2.5", "DESC_RUBRO": f'"{long}"', "MEDIDOR": "007"},
              {"MANDT": "8", "PRECIO_TOTAL": "-", "DESC_RUBRO": '1/2" pipe', "MEDIDOR": ""}]
    text = [(i, n, sign.join(row)) for i, (sign, names) in layouts.items()
            for n, row in enumerate([names, *[[v[c] for c in names] for v in values], ["bad", "line"]], 1)]
    files = spark.createDataFrame(
        [(i, f"f{i}/Datalle 0125.txt", "Datalle 0125.txt", sign) for i, (sign, _) in layouts.items()],
        "file_id long, path string, file_name string, delimiter string")
    lines = R.union_periods(spark, spark.createDataFrame(text, "file_id long, line_number long, line string"),
                            files, scratch)
    rows = {i: sorted((r.client, r.amount, r.description, r.meter, r.route) for r in lines.collect()
                      if r.file_id == i) for i in layouts}
    assert rows[1] == rows[2] == [("7", 2.5, long.replace('""', '"'), "007", None), ("8", None, '1/2" pipe', None, None)]
    bad = X.read_ingest(spark, f"{scratch}/union_periods/parsed", malformed=True).collect()
    assert sorted((r.file_id, r.line, r.field_count, r.expected_fields) for r in bad) == [
        (1, "bad;line", 2, 4), (2, "bad\tline", 2, 4)]


def test_long_quoted_fields_are_read(spark):
    """With and without an end to the quotes, and with other delimiters."""
    long = "x" * 1_000_000
    for sign in "|;,":
        lines = [f'a{sign}"{long}{sign}"{sign}b', f'a{sign}"{long}{sign}b']
        rows = spark.createDataFrame([(x,) for x in lines], "line string")
        found = [r[0] for r in rows.select(X.split_fields(F.col("line"), sign)).collect()]
        assert found == [["a", long + sign, "b"], ["a", '"' + long, "b"]]


def test_sums_of_large_amounts(spark):
    """Ten million large amounts, and one with many decimals, add up exactly."""
    assert spark.range(10_000_000).select(xsum(F.lit(9.9e7))).head()[0] == 9.9e14
    rows = spark.createDataFrame([(0.00004,), (-3.0,), (None,)], "amount double")
    assert rows.select(xsum("amount")).head()[0] == pytest.approx(-2.99996, abs=1e-12)
