"""Tests for strict CSV parsing against a character-level reference parser on all short lines."""

import itertools

from pyspark.sql import functions as F

from lastfive.functions.csv_lines import split_fields


def reference_parse_csv_line(line):
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character != '"' and state != "closed":
            fields[-1] += character
            state = "bare"
        else:
            return None
    return None if state == "quoted" else fields


def split(spark, lines):
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(lines_df.select("line", split_fields(F.col("line"))).collect())


def test_matches_reference_parser_on_all_lines_up_to_seven_characters(spark):
    lines = [
        "".join(line)
        for size in range(8)
        for line in itertools.product('",\\ ', repeat=size)
    ]
    assert split(spark, lines) == {
        line: reference_parse_csv_line(line) for line in lines
    }


def test_parses_very_long_lines(spark):
    escaped_quotes = '"' + 'a""' * 200_000 + '"'
    empty_fields = '"",' * 50_000
    assert split(spark, [escaped_quotes, escaped_quotes[:-1], empty_fields]) == {
        escaped_quotes: ['a"' * 200_000],
        escaped_quotes[:-1]: None,
        empty_fields: [""] * 50_001,
    }
