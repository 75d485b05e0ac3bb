"""Tests comparing production queries on the sample tables with reference SQL or Python implementations."""

import html
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from airlake.llm import duckdb_sql, queries
from tests.builders import rows_of
from tests.compare import assert_same_table, run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


def read_column_by_id(folder, table_name: str, column: str) -> dict:
    table = pq.read_table(folder / f"{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, duckdb_sql.EXACT_DUPLICATES),
        (queries.source_mix, duckdb_sql.SOURCE_TARGETS),
        (queries.url_verdicts, duckdb_sql.URL_RULE_MATCHES),
        (queries.jaccard_components, duckdb_sql.JACCARD_COMPONENTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    expected = run_sql(folder, statement)
    assert_same_table(
        query(spark, str(folder)).select(expected.column_names).toArrow(), expected
    )


def test_token_shards_match_tokenizer_output(spark, folder):
    texts = read_column_by_id(folder, "documents", "text")
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    )
    token_ids = [
        np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert rows_of(queries.token_shards(spark, str(folder))) == list(expected)


def test_page_texts_match_article_elements(spark, folder):
    expected = []
    for page_id, page in read_column_by_id(folder, "pages", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        expected.append(
            (
                page_id,
                "\n".join(
                    filter(
                        None,
                        (" ".join(html.unescape(block).split()) for block in blocks),
                    )
                ),
            )
        )
    assert (
        rows_of(queries.page_texts(spark, str(folder)), "page_id", "text") == expected
    )


def test_every_word_is_counted(spark, folder):
    actual = rows_of(
        queries.word_piece_counts(spark, str(folder)),
        "doc_id",
        "n_words",
        "n_tokens >= n_words",
    )
    assert actual == [
        (doc_id, len(text.split()), True)
        for doc_id, text in read_column_by_id(folder, "documents", "text").items()
    ]


def test_flags_documents_containing_benchmark_items(spark, folder):
    benchmark_items, texts = (
        {
            row_id: " ".join(re.findall(r"\w+", text.lower()))
            for row_id, text in read_column_by_id(folder, table_name, "text").items()
        }
        for table_name in ("benchmark", "documents")
    )
    expected = [
        (doc_id, any(item in text for item in benchmark_items.values()))
        for doc_id, text in texts.items()
    ]
    assert (
        rows_of(queries.benchmark_leaks(spark, str(folder)), "doc_id", "contaminated")
        == expected
    )


def test_language_predictions_are_accurate_on_held_out_set(spark, folder):
    labels = read_column_by_id(folder, "documents", "lang")
    held_out = rows_of(
        queries.document_languages(spark, str(folder)).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert [doc_id for doc_id, _ in held_out] == [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert np.mean([labels[doc_id] == lang for doc_id, lang in held_out]) > 0.98


def test_removes_text_from_documents_with_long_duplicate_passages(spark, folder):
    removed_bytes = dict(
        rows_of(
            queries.repeated_passages(spark, str(folder)), "doc_id", "removed_bytes"
        )
    )
    seen_hashes, ids_with_duplicates = set(), []
    for doc_id, text in read_column_by_id(folder, "documents", "text").items():
        words = text.split(" ")
        ngram_hashes = {
            hash(tuple(ngram))
            for start in range(len(words) - 50)
            if len(set(ngram := words[start : start + 51])) > 20
        }
        ids_with_duplicates += [doc_id] * bool(ngram_hashes & seen_hashes)
        seen_hashes |= ngram_hashes
    assert ids_with_duplicates and all(
        removed_bytes[doc_id] for doc_id in ids_with_duplicates
    )
