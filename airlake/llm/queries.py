"""Run each operator with production settings on a folder's `documents`, `pages` and `benchmark` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.decontamination import Decontaminator
from airlake.llm.exact_dedup import SnapshotStore, deduplicate
from airlake.llm.frames import configure_for_text
from airlake.llm.jaccard import JaccardJoin
from airlake.llm.language import LanguageModel, identify_languages
from airlake.llm.main_text import extract_main_text, fit_labeller
from airlake.llm.mixing import assign_cyclic_weights, plan_mix
from airlake.llm.shingles import ShingleConfig
from airlake.llm.substring_dedup import PassageDeduplicator
from airlake.llm.token_counts import count_tokens, read_vocabulary
from airlake.llm.token_store import write_token_store
from airlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from airlake.sources.folders import new_folder_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_VOCABULARY = "piece_bpe_32k.model"

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return configure_for_text(spark).read.parquet(f"{folder}/{table}.parquet")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def round_trip_token_store(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write a token store, by default in the shared folder, and read every document back through its index."""
    spark = docs.sparkSession
    store = write_token_store(
        docs,
        path or new_folder_path(spark, "tokens"),
        resolve_tokenizer_path(TRAINING_TOKENIZER),
    )
    return store.fetch(store.keys(spark)).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "copy"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    return deduplicate(
        read_table(spark, sf_dir, "documents"),
        SnapshotStore(spark, new_folder_path(spark, "snapshots")),
    )


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum, as read back from a token store."""
    return round_trip_token_store(read_table(spark, sf_dir, "documents")).drop("copy")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    plan = plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        MIX_VOLUME,
        MAX_EPOCHS,
        carry=("doc_id", "source"),
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "copies",
        "row.source",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words and subword tokens in each document."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"),
        read_vocabulary(resolve_tokenizer_path(WORD_PIECE_VOCABULARY)),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL and aliases to determine whether the page is allowed."""
    rule_structs = (F.struct(*map(F.lit, rule)) for rule in URL_RULES)
    rules = (
        spark.range(1)
        .select(F.inline(F.array(*rule_structs)))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, sf_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item."""
    return Decontaminator().report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents (Jaccard similarity >= 0.85 on four-word shingles)."""
    return JaccardJoin(ShingleConfig(n_words=4), similarity=0.85).components(
        read_table(spark, sf_dir, "documents")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence."""
    return PassageDeduplicator().apply(read_table(spark, sf_dir, "documents"))
