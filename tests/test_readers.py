"""Delimited and JSON readers: exact round trips of awkward made-up values."""

import json
import os
import tempfile

from rxmart.sources.extracts import EXTRACT_SCHEMAS, normalize_header
from rxmart.sources.files import (
    header_report,
    scan_delimited,
    scan_delimited_text,
    scan_json_lines,
    scan_json_multiline,
)

# Made-up product rows with a separator, quotes, a line break, outer spaces,
# an empty string and NULLs.
AWKWARD = [
    ("m1", " 007", 'Alpha "Forte" 10', "10MG", "1", "a|b", "acme "),
    ("M2", "8", "two\nlines", None, None, "", "Z"),
    ("M3", "9", "  padded  ", "5MG", "12", "B", None),
]
COLUMNS = ["market_cd", "prd_pack_id", "product_name", "strength", "brand_id", "brand_name", "prod_mnf"]


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="rxmart-io-"), name)


def test_delimited_text_round_trip(spark):
    path = _tmp("products")
    df = spark.createDataFrame(AWKWARD, ", ".join(f"{c} string" for c in COLUMNS))
    (df.write.option("header", "true").option("sep", "|").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = scan_delimited_text(spark, path)
    assert back.columns == COLUMNS
    assert sorted(tuple(r) for r in back.collect()) == sorted(AWKWARD)


def test_large_files_are_split_unless_fields_hold_line_breaks(spark):
    plain, broken = _tmp("plain.txt"), _tmp("broken.txt")
    with open(plain, "w") as f:
        f.write("id|note\n" + "".join(f'{i}|"said ""{i}"""\n' for i in range(20_000)))
    with open(broken, "w") as f:
        f.write('id|note\n1|"two\nlines"\n2|\n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        split = scan_delimited_text(spark, plain)
        assert split.rdd.getNumPartitions() > 4
        assert split.count() == 20_000 and split.where("id = '7'").first().note == 'said "7"'
        assert [tuple(r) for r in scan_delimited_text(spark, broken).collect()] == [("1", "two\nlines"), ("2", None)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_headers_are_normalised(spark):
    path = _tmp("hdr.txt")
    with open(path, "w") as f:
        f.write("MKT CD| MKT NM |x\nm1|cardio|1\n")
    assert normalize_header(" MKT NM ") == "MKT_NM"
    assert scan_delimited(spark, path).columns == ["MKT_CD", "MKT_NM", "x"]
    report = [tuple(r) for r in header_report(spark, {"market_definition": path}).orderBy("position").collect()]
    assert report == [("market_definition", 1, "MKT CD", "MKT_CD"), ("market_definition", 2, " MKT NM ", "MKT_NM"),
                      ("market_definition", 3, "x", "x")]


def test_inferred_delimited_types(spark):
    path = _tmp("inf.txt")
    with open(path, "w") as f:
        f.write("id|n\n007|1.5\n")
    df = scan_delimited(spark, path)
    assert dict(df.dtypes)["n"] == "double"


def test_json_lines_round_trip(spark):
    rows = [("P1\t", "Zoë", "O'Brien", None, "FM"), (" p2", "Łukasz", "Nguyễn", "Luk", None)]
    path = _tmp("p.json")
    with open(path, "w") as f:
        for r in rows:
            rec = dict(zip(["prescriber_id", "first_name", "last_name", "preffered_name", "person_specialty"], r))
            f.write(json.dumps({k: v for k, v in rec.items() if v is not None}) + "\n")
    back = scan_json_lines(spark, path, EXTRACT_SCHEMAS["prescriber"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_json_multiline_round_trip(spark):
    rows = [("P1", "1 Main St", "x" * 600, "Springfield", "MA", "01101"),
            (" P2 ", "2 Oak", None, None, "ma", None)]
    cols = ["person_code", "address_1", "address_2", "city", "state", "zip_code"]
    path = _tmp("a.json")
    with open(path, "w") as f:
        json.dump([dict(zip(cols, r)) for r in rows], f, indent=2)
    back = scan_json_multiline(spark, path, EXTRACT_SCHEMAS["prescriber_address"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows, key=lambda t: t[0])
    single = spark.read.schema(EXTRACT_SCHEMAS["prescriber_address"]).json(path)
    assert sorted(tuple(r) for r in single.collect()) != sorted(rows, key=lambda t: t[0])


def test_command_line_lists_and_shows_jobs(spark, sf_small, capsys):
    from rxmart.__main__ import job_names, main

    names = job_names()
    assert "refresh_all" in names and "g_market_share" in names and len(names) >= 70
    assert main(["list"]) == 0
    assert main(["show", "inspect_markets", sf_small, "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "market_code" in out
