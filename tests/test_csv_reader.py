"""The CSV folder reader gives the same rows however the files are cut."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tradeflows.plans.release import Release
from tradeflows.functions.text import csv_fields, ends_inside_quotes, pad_code
from tradeflows.sources import folder as csv_folder
from tradeflows.sources.folder import list_folder, read_flow_records, read_release_folder
from fixtures import EDGE_FILES, write_release

# Made-up flow files with awkward layout: Windows line ends, no final line
# break, blank lines, a row with too many fields, and padded values.
AWKWARD = dict(EDGE_FILES)
AWKWARD["BACI_HS02_Y2020_V1.csv"] = (
    "t,i,j,k,v,q\r\n2020,4,8,010121,10.5,1.0\r\n2020,4,8,270900,20.0,           NA\r\n"
    "2020,8,4,270900,NA,3.0\r\n2020,516,410,851712,30.5,     2.000\r\n2020,999,4,851712,5.0,1.0"
)
AWKWARD["BACI_HS02_Y2021_V1.csv"] = "t,j,i,k,v,q\n2021,4,410,851712,40.0,4.0\n\n2021,888,8,999999,7.0,NA\n"
AWKWARD["BACI_HS02_Y2023_V1.csv"] = "t,i,j,k,v,q\n2023,4,8,270900,1.0,1.0\n2023,4,8,270900,1.0,1.0,9\n"
AWKWARD["BACI_HS02_Y2019_V1.csv"] = "t,i,j,k,v\n" + "".join(f"2019,{n},8,{n:06d},{n}.5\n" for n in range(1, 400))


@pytest.fixture(scope="module")
def folder():
    return write_release(AWKWARD)


@pytest.fixture(params=[1 << 27, 3000])
def cut(spark, request):
    """Bytes of a file that one task reads."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _rows(spark, folder):
    listing = list_folder(spark, folder)
    flows = listing.where(F.col("path").contains("/BACI_HS02_Y") & F.col("path").endswith(".csv")
                          & ~F.col("path").contains("/old/"))
    return sorted(tuple(r) for r in read_flow_records(flows).collect())


def test_line_numbers_for_any_cut(spark, folder, cut):
    whole = _rows(spark, folder)
    by_file = {}
    for r in whole:
        by_file.setdefault(r[0], []).append(r[1])
    assert by_file["BACI_HS02_Y2019_V1.csv"] == list(range(2, 401))
    assert by_file["BACI_HS02_Y2021_V1.csv"] == [2, 4]
    assert by_file["BACI_HS02_Y2020_V1.csv"] == [2, 3, 4, 5, 6]
    # The line with an extra field is kept as a row no column can hold.
    assert (("BACI_HS02_Y2023_V1.csv", 3) + (None,) * 6) in whole


def test_values_are_raw_text(spark, folder):
    rows = {(r[0], r[1]): r[2:] for r in _rows(spark, folder)}
    assert rows[("BACI_HS02_Y2020_V1.csv", 3)] == ("2020", "4", "8", "270900", "20.0", "           NA")
    assert rows[("BACI_HS02_Y2021_V1.csv", 2)] == ("2021", "410", "4", "851712", "40.0", "4.0")
    assert rows[("BACI_HS02_Y2019_V1.csv", 2)][-1] is None


def test_verdicts_from_a_cut_folder(spark, folder):
    release = Release.from_folder(spark, folder)
    verdicts = {r["file_name"]: r["reason"] for r in release.status().collect()}
    assert verdicts == {
        "BACI_HS02_Y2019_V1.csv": None, "BACI_HS02_Y2020_V1.csv": None, "BACI_HS02_Y2021_V1.csv": None,
        "BACI_HS02_Y2022_V1.csv": "bad_value", "BACI_HS02_Y2023_V1.csv": "bad_value",
    }
    assert release.clean().where(F.col("file_name") == "BACI_HS02_Y2019_V1.csv").where(F.col("q").isNotNull()).count() == 0


def test_quoted_fields_and_unreadable_files(spark):
    # Made-up files: quoted line breaks and commas, a short record, a long one and an open quote.
    folder = write_release({
        "BACI_HS1 [a]_Y2020.csv": '\ufeff t ,"i",j,k,v,q\r\n2020,4,8,"01,\r\n\r\n21 ""x""",1.5,""\r\n\r\n2020,5,,NA,2\r\n',
        "BACI_HS1_Y2021.csv": "t,i,j,k\n2021,4,8,1\n2021,4,8,1,9\n",
        "BACI_HS1_Y2022.csv": 't,i,j,k\n2022,4,8,1\n2022,4,8,"1\n2022,4,8,1\n',
        "BACI_HS1_Y2023.csv": "",
    }, "next release")
    rows, unreadable = read_release_folder(spark, folder)
    name = "BACI_HS1 [a]_Y2020.csv"
    assert sorted(map(tuple, rows.collect())) == [
        (name, 2, "2020", "4", "8", '01,\r\n\r\n21 "x"', "1.5", ""), (name, 6, "2020", "5", "", "NA", "2", None)]
    assert sorted(map(tuple, unreadable.collect())) == [("BACI_HS1_Y2021.csv", 3), ("BACI_HS1_Y2022.csv", 3)]


def test_stray_quotes_are_text(spark, cut):
    # Made-up notes: quotes that open no field, far apart, and real enclosed fields between them.
    lines = [f"2020,4,8,{n:06d},1.5," + {5: '5" pipe', 9: '"two\nlines, ""a"" b"', 300: '12" x 3"', 301: '"closed"', 302: '"a"b"c'}.get(n, "")
             for n in range(400)]
    folder = write_release({"BACI_HS1_Y2020.csv": "t,i,j,k,v,note\n" + "\n".join(lines) + "\n"})
    rows, unreadable = read_release_folder(spark, folder)
    assert rows.count() == 400 and unreadable.count() == 0
    notes = read_flow_records(list_folder(spark, folder), ("note",)).where("note != ''").select("k", "note", "line_no").collect()
    assert {int(row.k): (row.note, row.line_no) for row in notes} == {
        5: ('5" pipe', 7), 9: ('two\nlines, "a" b', 11), 300: ('12" x 3"', 303), 301: ("closed", 304), 302: ('ab"c', 305)}


def test_records_match_pythons_reader_wherever_blocks_end(spark):
    # Made-up text: random fields full of quotes, commas and line breaks.
    draw = random.Random(5)
    files = {}
    for number in range(6):
        rows = [["2020", "4", "8", str(k), "".join(draw.choices('ab",\n', [8, 8, number, 2, 1], k=draw.randrange(9)))] for k in range(300)]
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows([["t", "i", "j", "k", "note"], *rows])
        files[f"BACI_HS1_Y202{number}.csv"] = out.getvalue()
    folder = write_release(files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        found = read_flow_records(list_folder(spark, folder), ("note",)).select("file_name", "line_no", "k", "note").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = []
    for name, text in files.items():
        reader, begins = csv.reader(io.StringIO(text, newline="")), 1
        for fields in reader:
            if begins > 1:
                want.append((name, begins, fields[3], fields[4]))
            begins = reader.line_num + 1
    assert sorted(map(tuple, found)) == sorted(want)


def test_a_quote_left_open_rejects_its_file_without_joining_the_rest(spark, monkeypatch):
    monkeypatch.setattr(csv_folder, "MAX_RECORD_LINES", 50)
    lines = [f'2020,4,8,{n},{chr(34) if n in (10, 190) else ""}x' for n in range(200)]
    folder = write_release({"BACI_HS1_Y2020.csv": "t,i,j,k,note\n" + "\n".join(lines), "BACI_HS1_Y2021.csv": "t,i,j,k\n2021,4,8,1\n"})
    rows, unreadable = read_release_folder(spark, folder)
    assert [row.file_name for row in rows.collect()] == ["BACI_HS1_Y2021.csv"]
    assert sorted(map(tuple, unreadable.collect())) == [("BACI_HS1_Y2020.csv", 12)]


def test_fields_and_open_quotes(spark):
    texts = ['a,"b,""c""",d', '"a\nb",', ',,', '"a"b,c', 'a"b,"c', '"', '""', '"""', '5" x,6" y', '"a",b"', ' "a"']
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", csv_fields("text").alias("fields"), ends_inside_quotes("text").alias("open")).collect()
    for row in rows:
        if not row.open:
            assert row.fields == next(csv.reader(io.StringIO(row.text, newline="")))
    assert [row.text for row in rows if row.open] == ['a"b,"c', '"', '"""']


def test_only_digits_are_padded(spark):
    codes = ["123", "123\n", "12a", "", None, "1234567"]
    padded = [row[0] for row in spark.createDataFrame([(code,) for code in codes], "k string").select(pad_code("k")).collect()]
    assert padded == ["000123", "123\n", "12a", "", None, "1234567"]
