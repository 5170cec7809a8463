"""Reading real files: text files, the country file format and CSV exports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from streamtally import schemas
from streamtally.operators import text
from streamtally.sources import files

# Made-up file contents for the test.
BODIES = {
    "a.txt": "Hello  world\n- exit\t3.14 ",
    "b c.txt": "",
    "ünï.txt": "   \n\t ",
    "d.txt": "no break　ideo",
}


@pytest.fixture(scope="module")
def text_dir():
    folder = tempfile.mkdtemp(prefix="text-files-")
    for name, body in BODIES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write(body)
    return folder


def test_read_text_files_and_tokenize(spark, text_dir):
    got = files.read_text_files(spark, text_dir)
    tokens = text.file_tokens(got).join(got.select("file_id", "path"), "file_id")
    by_file = {}
    for r in tokens.orderBy("file_id", "token_no").collect():
        by_file.setdefault(os.path.basename(r.path), []).append(r.value)
    assert by_file == {"a.txt": ["Hello", "world", "-", "exit", "3.14"], "d.txt": ["no break", "ideo"]}
    # Zero-length files are skipped by the file scan.
    assert {r.length for r in got.collect()} == {len(b.encode()) for b in BODIES.values() if b}


def test_stream_text_files_reads_each_file_once(spark, text_dir):
    out = tempfile.mkdtemp(prefix="text-files-out-")
    for _ in range(2):
        query = (files.stream_text_files(spark, text_dir).writeStream.format("parquet")
                 .option("checkpointLocation", f"{out}/ck").trigger(availableNow=True).start(f"{out}/data"))
        query.awaitTermination(120)
    assert spark.read.parquet(f"{out}/data").count() == len([b for b in BODIES.values() if b])


def test_country_lines_parse_and_quarantine(spark):
    # Made-up country lines for the test.
    lines = ["1, AA, Northland", "2, BB, Eastland, Republic of", "3,\\tNA , Île Verte ",
             "4, DD, ", "5, EE,", "x, FF, Westland", "", "99999999999, GG, Big"]
    rows = [(i + 1, line.replace("\\t", "\t")) for i, line in enumerate(lines)]
    parsed = files.parse_country_lines(spark.createDataFrame(rows, "line_no bigint, line string"))
    valid = [(r.line_no, r.country_id, r.code, r.name)
             for r in files.valid_countries(parsed).orderBy("line_no").collect()]
    assert valid == [(1, 1, "AA", "Northland"), (2, 2, "BB", "Eastland"), (3, 3, "NA", "Île Verte"),
                     (4, 4, "DD", "")]
    rejected = {r.line_no: r.reason for r in files.rejected_countries(parsed).collect()}
    assert set(rejected) == {5, 6, 7, 8}


def test_csv_round_trip_and_no_overwrite(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="csv-"), "purchases")
    rows = [(1, 2, 3, None, 5), (2, 2, 3, 0, None), (2, 2, 3, 0, None)]
    df = spark.createDataFrame(rows, schemas.RETAIL_FILE_SCHEMAS["purchases"])
    files.write_csv(df, target)
    lines = sorted(r.value for r in spark.read.text(target).collect())
    assert lines == ["1,2,3,,5", "2,2,3,0,", "2,2,3,0,"]
    back = files.read_retail_table(spark, os.path.dirname(target), "purchases")
    assert sorted(tuple(r)[1:6] for r in back.collect()) == sorted(rows)
    with pytest.raises(FileExistsError):
        files.write_csv(df, target)


def test_csv_loader_sets_aside_bad_lines(spark):
    lines = spark.createDataFrame([("1,9.0E-4",), ("2,12.5",), ("3",), ("x,1.0",), ("4,abc",), ("5,1,2",)],
                                  "value string")
    parsed = files.parse_csv_lines(lines, schemas.RETAIL_FILE_SCHEMAS["commodities"])
    good = sorted((r.commodity_id, r.price) for r in parsed.where(F.col("reason").isNull()).collect())
    assert good == [(1, 9.0e-4), (2, 12.5)]
    assert parsed.where(F.col("reason").isNotNull()).count() == 4
