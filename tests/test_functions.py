"""Tests for column expressions on edge cases that a naive implementation gets wrong."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from airlake.functions import clock, numbers, paths
from airlake.schemas import CSV_LINES
from airlake.sources.clean_csv import parse_lines
from airlake.sources.payloads import flatten, with_payload
from airlake.warehouse.rules import MEASURE_FIELDS, conform
from tests.awkward_data import MALFORMED_DOCUMENTS, EMPTY_DOCUMENTS
from tests.builders import at, entry, make_dataframe, payload, rows_of


def test_mean_is_rounded_once_with_ties_away_from_zero(spark):
    cases = [
        ("201", 200, 1.01),
        ("-201", 200, -1.01),
        ("1.43", 2, 0.72),
        ("499.9999", 100_000, 0.0),
    ]
    cases += [("24999999999.9999", 5_000_000_000_000, 0.0), ("0", 0, None)]
    df = make_dataframe(
        spark,
        "total DECIMAL(20,4), n BIGINT, mean DOUBLE",
        [(Decimal(total), n, mean) for total, n, mean in cases],
    )
    assert rows_of(
        df.withColumn("mean", numbers.rounded_mean(F.col("total"), F.col("n")))
    ) == rows_of(df)


def test_conform_rounds_ties_using_decimal_representation(spark):
    ties_df = spark.range(0, 10**10, 49_999).selectExpr(
        "(id * 10 + 5) / 100000D AS co", "(id + 1) * 0.0001 AS wanted"
    )
    signed_ties_df = ties_df.union(ties_df.selectExpr("-co", "-wanted"))
    assert (
        conform(signed_ties_df, MEASURE_FIELDS[1:2])
        .filter("NOT co <=> wanted")
        .isEmpty()
    )


def test_hours_before_1970_round_down(spark):
    df = make_dataframe(spark, "t TIMESTAMP", [(at("1969-12-31 23:59:59.5"),)])
    time_parts_df = df.select(
        clock.epoch_hour("t"), clock.utc_date("t"), clock.utc_hour("t")
    )
    assert rows_of(time_parts_df) == [(-1, date(1969, 12, 31), 23)]


def test_slugify_preserves_accents_and_does_not_trim(spark):
    df = make_dataframe(spark, "city STRING", [(" Étang  Bleu ",), ("ΟΔΟΣ 1",)])
    assert rows_of(df.select(paths.slugify("city"))) == [
        ("_étang__bleu_",),
        ("οδος_1",),
    ]


def test_raw_file_path_round_trips_slug_and_fetch_time(spark):
    df = make_dataframe(
        spark, "slug STRING, t TIMESTAMP", [("50% a_b", at("2024-02-29 23:59:59.9"))]
    )
    paths_df = df.select(paths.raw_file_path("slug", "t").alias("path"))
    assert rows_of(
        paths_df.select(
            "path", paths.extract_folder("path"), paths.extract_fetch_time("path")
        )
    ) == [
        (
            "raw/50% a_b/50% a_b_20240229T235959.json",
            "50% a_b",
            at("2024-02-29 23:59:59"),
        )
    ]


def test_extract_fetch_time_returns_null_for_invalid_timestamps(spark):
    invalid_timestamps = [
        "20230229T000000",
        "20240301T240000",
        "20240301T235960",
        "00000101T000000",
        "120240301T000000",
    ]
    df = make_dataframe(
        spark,
        "path STRING",
        [(f"raw/a/a_{timestamp}.json",) for timestamp in invalid_timestamps],
    )
    assert set(rows_of(df.select(paths.extract_fetch_time("path")))) == {(None,)}


def test_long_inputs_are_parsed_without_truncation(spark):
    name = 'a""b,' * 100_000
    line_df = make_dataframe(
        spark, CSV_LINES, [(1, f'"{name}",B,1,2,2024-03-01 00:00:00+00:00,1,,,,,,,,')]
    )
    assert rows_of(parse_lines(line_df), "length(ville)") == [(400_000,)]
    history_df = make_dataframe(
        spark, "content STRING", [(payload(*[entry("2024-03-01")] * 20_000),)]
    )
    assert rows_of(flatten(history_df), "max(pos)") == [(19_999,)]


def test_payload_must_be_single_strict_json_object_matching_schema(spark):
    # Synthetic malformed documents, including some that lenient parsers accept.
    malformed = [
        *MALFORMED_DOCUMENTS,
        None,
        '{"coord": {"lat": NaN}}',
        '{"list": [{},]}',
        "{},{}",
        '{}],"closed":true',
    ]
    documents_df = make_dataframe(
        spark, "content STRING", [(text,) for text in malformed + EMPTY_DOCUMENTS]
    )
    parsed_df = with_payload(documents_df).filter("payload IS NOT NULL")
    assert rows_of(parsed_df, "content") == sorted((text,) for text in EMPTY_DOCUMENTS)


def test_flatten_preserves_entry_positions_and_supports_extra_components(spark):
    text = payload(
        None, {"dt": 5, "main": {}}, entry("2024-03-01", None, co=0, ch4=1.5, CO=9)
    )
    readings_df = flatten(
        make_dataframe(spark, "content STRING", [(text,)]),
        components=("co", "no", "ch4"),
    )
    assert rows_of(readings_df) == [(2, at("2024-03-01"), None, 0.0, None, 1.5)]
