"""Parse the provider's JSON documents with a declared schema and flatten them into readings."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.evaluation import evaluate_once
from airlake.schemas import PAYLOAD, POLLUTANTS

# 9999-12-31 23:59:59 UTC, the maximum timestamp allowed in a payload.
_MAX_EPOCH_SECONDS = 253_402_300_799

# Both values are random, so input text cannot close the envelope early or forge another one.
_DOCUMENTS = f"documents_{secrets.token_hex(8)}"
_SENTINEL = secrets.randbits(52)
_ENVELOPE_SCHEMA = f"{_DOCUMENTS} ARRAY<{PAYLOAD}>, damage STRING"
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "damage",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_payload(df: DataFrame, json_col: Column | str = "content") -> DataFrame:
    """Add a parsed `payload`, which is null unless the input is exactly one JSON object matching the payload schema.

    `from_json` stops after the first value and ignores trailing content. To detect that, the input is wrapped in
    an envelope and parsed as the first element of a two-element array that must end with a sentinel.
    """
    wrapped = F.concat(
        F.lit('{"%s":[' % _DOCUMENTS),
        json_col,
        F.lit(',{"coord":{"lon":%d}}]}' % _SENTINEL),
    )
    parsed_df = df.withColumn(
        "_envelope",
        evaluate_once(F.from_json(wrapped, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
    )
    documents = f"_envelope.{_DOCUMENTS}"
    document = f"get({documents}, 0)"
    is_valid = (
        f"_envelope.damage IS NULL AND array_size({documents}) = 2 AND get({documents}, 1).coord.lon = {_SENTINEL}"
        f" AND coalesce(array_min({document}.list.dt) >= 0, true)"
        f" AND coalesce(array_max({document}.list.dt) <= {_MAX_EPOCH_SECONDS}, true)"
    )
    return parsed_df.withColumn(
        "payload", F.expr(f"IF({is_valid}, {document}, NULL)")
    ).drop("_envelope")


def entry_count() -> Column:
    """Return the size of `payload.list`, or 0 if it is null."""
    return F.coalesce(F.array_size("payload.list"), F.lit(0))


def is_complete(entry: Column) -> Column:
    """Return whether a list entry has the fields required of a reading: `dt`, `main` and `components`."""
    return (
        entry["dt"].isNotNull()
        & entry["main"].isNotNull()
        & entry["components"].isNotNull()
    )


def entries(documents_df: DataFrame) -> DataFrame:
    """Explode `payload` into one row per list `entry` with its index `pos`. Both are null if there are no entries."""
    exploded_df = documents_df.select(
        "*", F.posexplode_outer("payload.list").alias("pos", "entry")
    )
    return exploded_df.withColumn("pos", F.col("pos").cast("bigint")).drop("payload")


def last_component(name: Column) -> Column:
    """Look up any component of `entry` by name, returning the last value if the key is duplicated."""
    names, values = (
        F.reverse(map_func("entry.components"))
        for map_func in (F.map_keys, F.map_values)
    )
    return F.get(values, F.array_position(names, name).cast("int") - 1)


def reading_columns(components: tuple[str, ...] = POLLUTANTS) -> list[Column]:
    """Extract `observed_at`, `aqi` and one column per component from `entry`. Missing values are null."""
    return [
        F.timestamp_seconds("entry.dt").alias("observed_at"),
        F.col("entry.main.aqi").alias("aqi"),
        *(
            F.try_element_at("entry.components", F.lit(name)).alias(name)
            for name in components
        ),
    ]


def flatten(
    documents_df: DataFrame, components: tuple[str, ...] = POLLUTANTS
) -> DataFrame:
    """Flatten `content` to one row per reading, keeping the other columns. Invalid or incomplete input is dropped."""
    passthrough_cols = [name for name in documents_df.columns if name != "content"]
    complete_df = entries(with_payload(documents_df)).filter(
        is_complete(F.col("entry"))
    )
    return complete_df.select(*passthrough_cols, "pos", *reading_columns(components))
