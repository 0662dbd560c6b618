"""Test CSV parsing against Python's standard library. All malformed records are synthetic."""

import csv
import gzip
import io
import random
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, col
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from starshelf.functions.csv_text import MISSING_VALUE_TOKENS, split_fields, cast_values
from starshelf.session import settings
from starshelf.sources.csv_files import read_multi_line_csv, read_single_line_csv
from starshelf.sources.csv_records import RATING_FEED, parse_records
from tests.support import make_df, collect_rows, collect_sorted

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": 97,
    "spark.sql.files.openCostInBytes": 1,
}


def parse_texts(spark, texts, data_type):
    value_col = cast_values(array("text"), data_type)[0].alias("value")
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", value_col)))


def test_split_fields_matches_stdlib_for_all_short_records(spark):
    records = [
        "".join(chars)
        for size in range(1, 7)
        for chars in product('a,"\\ ', repeat=size)
    ]
    df = make_df(spark, [(record,) for record in records], "record string")
    for record, fields in collect_rows(
        df.select("record", split_fields(col("record")))
    ):
        assert fields == next(csv.reader([record])), record


def test_large_field_with_many_quotes_is_not_truncated(spark):
    text = 'é"\n,😀' * 100_000
    record = '1,"' + text.replace('"', '""') + '",2'
    df = make_df(spark, [(record,)], "record string")
    assert collect_rows(df.select(split_fields(col("record")))) == [(["1", text, "2"],)]


def test_integer_cast_requires_whole_numbers_in_range(spark):
    valid_cases = {
        "007": 7,
        " +4 ": 4,
        "-0": 0,
        "2008.0": 2008,
        "5.": 5,
        ".5e1": 5,
        "1200E-2": 12,
        "0e999999999999": 0,
        "9007199254740993.000": 2**53 + 1,
        "9223372036854775807": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "1" + "0" * 500 + "e-500": 1,
    }
    invalid_cases = [
        *["4.5", "0.95", "4." + "0" * 60 + "1", "1e-999999999", "1e999999999"],
        *[
            "9223372036854775808",
            "1,2",
            "1 2",
            "\t4",
            "4\n",
            "４",
            "0x10",
            "1_0",
            "4d",
            "4L",
        ],
        *[" ", ".", "e5", "1e", "--1", "Infinity"],
    ]
    expected = valid_cases | dict.fromkeys(invalid_cases)
    assert parse_texts(spark, expected, LongType()) == expected
    int32_cases = {"2147483647": 2**31 - 1, "2147483648": None, "-2147483649": None}
    assert parse_texts(spark, int32_cases, IntegerType()) == int32_cases


def test_decimals_round_half_away_from_zero(spark):
    rounded = {
        "4.005": "4.01",
        "-4.005": "-4.01",
        "4.00" + "4" + "9" * 50: "4.00",
        "4": "4.00",
    }
    rounded |= {"9.994": "9.99", "425e-2": "4.25", "1e-999999999": "0.00"}
    expected = {text: Decimal(value) for text, value in rounded.items()}
    expected |= dict.fromkeys(["9.995", "10", "four"])
    assert parse_texts(spark, expected, DecimalType(3, 2)) == expected


def test_only_exact_missing_value_tokens_parse_as_null(spark):
    expected = dict.fromkeys(MISSING_VALUE_TOKENS) | {
        text: text for text in [" ", "NA ", "Null"]
    }
    assert parse_texts(spark, expected, StringType()) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multi_line_records_across_input_splits(spark, tmp_path, line_end):
    choice = random.Random(1).choice
    multi_line_field = '"' + "f\n" * 120 + '"'
    fields = [
        "a",
        "",
        '5" nails',
        '"b,c"',
        '"d\ne"',
        '"""\n"""',
        '"\r\n,"',
        multi_line_field,
    ]
    files = [
        [",".join(choice(fields) for _ in range(3)) for _ in range(15)]
        for _ in range(2)
    ]
    for name, records in zip("ab", files):
        text = line_end.join(records) + line_end
        assert len(list(csv.reader(io.StringIO(text, newline="")))) == len(records)
        (tmp_path / f"{name} 1.csv").write_bytes(text.encode())

    with settings(spark, TINY_SPLITS):
        csv_input = read_multi_line_csv(spark, str(tmp_path))

    assert collect_sorted(csv_input.headers) == [(1, files[0][0]), (2, files[1][0])]
    assert collect_sorted(csv_input.records) == [
        (file_id, record_no, record)
        for file_id, records in enumerate(files, start=1)
        for record_no, record in enumerate(records[1:], start=1)
    ]


@pytest.mark.parametrize("read", [read_single_line_csv, read_multi_line_csv])
def test_columns_are_mapped_by_per_file_header(spark, tmp_path, read):
    lines = "".join(f"{book_id},1,5\r\n" for book_id in range(100))
    (tmp_path / "a.csv").write_bytes(f"﻿book_id,user_id,rating\r\n{lines}\r\n".encode())
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'"rating",user_id,book_id\n\n"4",2,#N/A')
    )
    (tmp_path / "c.csv").write_text("user_id,book_id,rating\n" * 2 + "#NA,7\n\t\n")

    with settings(spark, TINY_SPLITS):
        parsed_df = parse_records(read(spark, str(tmp_path)), RATING_FEED)
        actual = collect_sorted(parsed_df.drop("record_no"))

    assert actual == [
        *[(1, 1, book_id, 5, None) for book_id in range(100)],
        (2, 2, None, 4, None),
        (3, None, None, None, "malformed_number"),
        (3, None, None, None, "malformed_number"),
        (3, None, 7, None, None),
    ]
