"""End-to-end corpus pipeline tests that check each stage on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airlake.llm.token_store import TokenStore
from airlake.sources.folders import materialize
from tests.builders import make_arrow_table
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    TextGenerator,
    documents,
)

BENCHMARK_ITEM = TextGenerator().text(30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, [(1, BENCHMARK_ITEM), (None, None)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_stages_output_expected_rows_and_share_input_schema(spark, folder, settings):
    settings({corpus_pipeline.OUTPUT_OPTION: f"{folder}/tokens"})
    generators = {"aa": TextGenerator(), "bb": TextGenerator(1, "абвгдежзик")}
    generators["aa"].random.seed(5)
    rows = [
        (n, generators[lang].text(150), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows += [
        (None, generators["aa"].text(150)),
        (40, generators["bb"].text(40_000), None, "s0"),
    ]
    clean_ids = [row[0] for row in rows]
    rows += [
        (50, None),
        (51, ""),
        (52, "1 2 3"),
        rows[0],
        (60, rows[1][1] + " да"),
        (70, f"{rows[2][1][:300]} {BENCHMARK_ITEM}"),
    ]

    docs_df, id_counts_by_stage = documents(spark, rows), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert id_counts_by_stage["language_id"] == Counter([*clean_ids, 0, 60, 70])
    assert id_counts_by_stage["near_duplicates"] == Counter([*clean_ids, 70])
    assert id_counts_by_stage["decontamination"] == Counter(clean_ids)
    assert (
        set(id_counts_by_stage["source_mix"]) <= set(clean_ids)
        and max(id_counts_by_stage["source_mix"].values()) == 2
    )
    assert id_counts_by_stage["token_shards"] == id_counts_by_stage["source_mix"]
    last_row = docs_df.orderBy("start").tail(1)[0]
    assert (
        last_row.doc_id is None
        and len(TokenStore.open(f"{folder}/tokens").get(None, last_row["copy"]))
        == last_row.n_tokens
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert corpus_pipeline.run(spark, folder).isEmpty()
