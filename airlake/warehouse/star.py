"""The star schema as DataFrames, independent of storage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions.clock import to_epoch_hour
from airlake.functions.numbers import cast_to_portable_types
from airlake.warehouse.rules import DIM_CITY, DIM_TIME, FACT_AQI


@dataclass(frozen=True)
class Star:
    """A fact table at city-hour grain, with its city and time dimensions.

    The city dimension grows with the data, so queries aggregate facts by `id_city` first and then call `named`
    to join the dimension to the smaller result.
    """

    cities: DataFrame
    hours: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the three DataFrames keyed by table name."""
        return {
            DIM_CITY.name: self.cities,
            DIM_TIME.name: self.hours,
            FACT_AQI.name: self.facts,
        }

    def timed_facts(self) -> DataFrame:
        """Join the facts to the time dimension and add `epoch_hour`. Surrogate keys are not chronological."""
        return self.facts.join(
            self.hours.withColumn("epoch_hour", to_epoch_hour("date", "hour")),
            "id_time",
        )

    def series(self, pollutant: str) -> DataFrame:
        """Return `id_city`, `epoch_hour` and the pollutant as a double, keeping only non-negative values."""
        value = F.col(pollutant)
        return (
            self.timed_facts()
            .filter(value >= 0)
            .select("id_city", "epoch_hour", value.cast("double"))
        )

    def daily_index(self) -> DataFrame:
        """Return the unrounded `avg_aqi` for each `id_city` and `date` with at least one non-null AQI."""
        facts_with_aqi = self.timed_facts().filter(F.col("aqi").isNotNull())
        return facts_with_aqi.groupBy("id_city", "date").agg(
            F.avg("aqi").alias("avg_aqi")
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Join the city dimension on `id_city` to add `city`, `country` and the coordinates."""
        return df.join(self.cities.withColumnRenamed("name", "city"), "id_city")

    def flat(self) -> DataFrame:
        """Return the facts denormalized with both dimensions and cast to portable numeric types."""
        return cast_to_portable_types(self.named(self.timed_facts()))

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run SQL on the views `dim_city`, `dim_time` and `fact_aqi`, with `:name` parameters."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)
        return self.facts.sparkSession.sql(query, args=parameters)
