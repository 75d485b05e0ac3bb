"""Pipeline that turns raw documents into token shards for training, using the `airlake.llm` operators.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages but the last
return complete input rows, preserving any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from airlake.llm.decontamination import Decontaminator
from airlake.llm.jaccard import JaccardJoin
from airlake.llm.language import LanguageModel, filter_identified_docs
from airlake.llm.mixing import assign_cyclic_weights, mix_sources
from airlake.llm.queries import (
    MAX_EPOCHS,
    MIX_VOLUME,
    SOURCE_WEIGHT_CYCLE,
    read_table,
    round_trip_token_store,
)
from airlake.llm.shingles import ShingleConfig
from airlake.sources.folders import Staging, materialize

# Spark config key naming a new directory for the token store. If unset, one is created under the shared directory.
OUTPUT_OPTION = "spark.airlake.corpus.output"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or have no identifiable language. The model is fit on labelled rows."""
    return filter_identified_docs(docs, LanguageModel.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return JaccardJoin(ShingleConfig(n_words=5), similarity=0.8).drop_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return Decontaminator().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target volume. Repeated documents keep their `doc_id`."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX_VOLUME, MAX_EPOCHS
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids, treating null text as empty, and return its key, location, length and checksum."""
    return round_trip_token_store(docs, spark.conf.get(OUTPUT_OPTION, None))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in filter_stages:
            docs = staging.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
