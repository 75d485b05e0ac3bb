"""Data contract checks for the clean CSV: sort order, one row per city and hour, and a valid AQI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import epoch_hour
from airlake.operators.timeline import with_next_row
from airlake.schemas import AQI_LEVELS
from airlake.sources.clean_csv import parse_lines
from airlake.sources.folders import Staging, materialize

_KEY = ["ville", "pays", "date_heure"]
_CITY_HOUR_KEY = ["ville", "pays", "hour"]
_LINES_PER_BLOCK = 50_000


def find_contract_violations(lines: DataFrame) -> DataFrame:
    """Return one row per contract violation in the well-formed lines, with the conflicting earlier line if any.

    The `problem` column is one of:

    - 'out_of_order': the line sorts before the previous well-formed line.
    - 'repeated_key': an earlier line has the same city and timestamp.
    - 'repeated_hour': the key is new, but an earlier line has the same city and hour.
    - 'off_scale': the AQI is not a valid level.
    """
    with Staging(lines.sparkSession) as staging:
        parsed = (
            parse_lines(lines).filter("verdict = 'ok'").select("line_no", *_KEY, "aqi")
        )
        rows, stats = staging.keep_with(
            parsed, n=F.count("*"), first=F.min("line_no"), last=F.max("line_no")
        )

        # Line numbers can have arbitrarily large gaps, so scale the block size by their average spacing.
        line_span = (stats["last"] or 0) - (stats["first"] or 0)
        block_size = min(line_span * _LINES_PER_BLOCK // max(stats["n"], 1) + 1, 2**62)
        pairs = with_next_row(rows.drop("aqi"), [], "line_no", _KEY, block_size).filter(
            "next IS NOT NULL"
        )
        out_of_order = pairs.filter(
            "(next.ville, next.date_heure) < (ville, date_heure)"
        ).selectExpr(
            "next.line_no",
            "'out_of_order' AS problem",
            *(f"next.{name}" for name in _KEY),
            "line_no AS other_line_no",
        )

        first_by_key = rows.groupBy(_KEY).agg(F.min("line_no").alias("first_of_key"))
        first_by_key = first_by_key.withColumn("hour", epoch_hour("date_heure"))
        first_by_hour = first_by_key.groupBy(_CITY_HOUR_KEY).agg(
            F.min("first_of_key").alias("first_of_hour")
        )
        duplicate_keys = rows.join(first_by_key, _KEY).filter("line_no > first_of_key")
        duplicate_hours = first_by_key.join(first_by_hour, _CITY_HOUR_KEY).filter(
            "first_of_key > first_of_hour"
        )
        return materialize(
            out_of_order.union(
                duplicate_keys.selectExpr(
                    "line_no", "'repeated_key'", *_KEY, "first_of_key"
                )
            )
            .union(
                duplicate_hours.selectExpr(
                    "first_of_key", "'repeated_hour'", *_KEY, "first_of_hour"
                )
            )
            .union(
                rows.filter(~F.col("aqi").isin(*AQI_LEVELS)).selectExpr(
                    "line_no", "'off_scale'", *_KEY, "NULL"
                )
            )
        )
