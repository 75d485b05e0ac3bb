"""Tests for exact deduplication against stored snapshots."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from airlake.llm import exact_dedup
from airlake.llm.exact_dedup import SnapshotStore, deduplicate
from tests.builders import list_data_files, get_metric_values, rows_of
from tests.llm.samples import TextGenerator, documents


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "the store's folder"), keys_per_filter=5)


def test_keeps_smallest_id_per_text_across_batches(spark, store):
    generator = TextGenerator()
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \t b",
        "a\vb",
        "a\xa0b",
        "A b",
        "a b ",
        generator.text(200_000),
    ]
    texts += [generator.text(5) for _ in range(150)]
    rows = [(n - 50, generator.random.choice(texts)) for n in range(400)] + list(
        enumerate(texts, 1000)
    )
    rows += [
        (7, "repeated"),
        (7, "repeated"),
        (None, "repeated"),
        (None, "no id"),
        (None, "no id"),
    ]
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256(re.sub("[ \t-\r]+", " ", text or "").encode()).hexdigest()
        ].append(doc_id)
    expected = []
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    assert sorted(
        rows_of(deduplicate(documents(spark, rows), store)), key=repr
    ) == sorted(expected, key=repr)


def test_earlier_batch_takes_precedence_and_its_snapshot_is_immutable(
    spark, store, tmp_path
):
    store.ingest(documents(spark, [(10, "old"), (11, "other")]), "monday")
    monday_files = list_data_files(tmp_path)
    tuesday_df = documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        result_df = store.ingest(tuesday_df, "tuesday")
        assert rows_of(result_df, "doc_id", "keep_id", "kept") == [
            (1, 10, False),
            (2, 2, True),
            (3, 2, False),
        ]
    assert list(store.snapshots()) == [
        "monday",
        "tuesday",
    ] and monday_files <= list_data_files(tmp_path)

    digests = spark.range(2000).select(
        F.sha2(F.expr("IF(id = 0, 'old', string(id))"), 256).alias("text_sha256")
    )
    assert rows_of(store.screen(digests, store.snapshots()["monday"])) == [
        (hashlib.sha256(b"old").hexdigest(),)
    ]
    assert store.screen(digests, store.snapshots()["tuesday"]).isEmpty()


def test_resolves_hash_collisions_by_comparing_text(spark, store, monkeypatch):
    monkeypatch.setattr(
        exact_dedup.F, "sha2", lambda column, _: F.length(column).cast("string")
    )
    store.ingest(documents(spark, [(1, "abc"), (2, "four")]), "first")
    result_df = store.ingest(documents(spark, [(3, "xyz"), (4, "four")]), "second")
    assert rows_of(result_df, "doc_id", "keep_id") == [(3, 3), (4, 2)]


def test_shuffles_text_only_for_duplicate_candidates(
    spark, store, settings, written_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    generator = TextGenerator()
    texts = [generator.text(3000) for _ in range(200)]
    assert deduplicate(
        documents(spark, list(enumerate(texts + texts[:10]))), store
    ).filter("kept").count() == len(texts)
    assert (
        sum(get_metric_values(written_plans, "ShuffleExchangeExec", "dataSize"))
        < sum(map(len, texts)) / 4
    )


def test_bucket_count_can_change_between_batches(spark, store, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for batch, n_buckets in enumerate((3, 7, 2)):
        settings({"spark.sql.shuffle.partitions": str(n_buckets)})
        rows = [(100 * batch + n, f"text {n}") for n in range(20 * batch + 20)]
        result_df = store.ingest(documents(spark, rows), f"batch_{batch}")
        assert rows_of(result_df, "keep_id") == [
            (100 * (n // 20) + n,) for n in range(len(rows))
        ]
    assert rows_of(
        spark.read.parquet(f"{store.folder.path}/*/texts"), "text"
    ) == sorted((text,) for _, text in rows)


def test_deduplicates_against_snapshot_without_index(spark, store):
    store.ingest(documents(spark, [(10, "old"), (11, "other")]), "monday")
    metadata = store.folder.read_note("monday")
    snapshot_path = f"{store.folder.path}/{metadata['folder']}"
    legacy_path = f"{store.folder.path}/older"
    texts = spark.read.parquet(f"{snapshot_path}/texts").select(
        "text_sha256", "text", "keep_id"
    )
    exact_dedup._write_buckets(texts, f"{legacy_path}/texts", "text_sha256", 5)
    spark.read.parquet(f"{snapshot_path}/filters").write.parquet(
        f"{legacy_path}/filters"
    )
    store.folder.write_note(
        "monday",
        {"folder": "older", "n_buckets": 5, "n_filters": metadata["n_filters"]},
    )

    result_df = store.ingest(documents(spark, [(1, "old"), (2, "new")]), "tuesday")
    assert rows_of(result_df, "doc_id", "keep_id", "kept") == [
        (1, 10, False),
        (2, 2, True),
    ]


def test_empty_input_returns_empty_result(spark, store):
    assert deduplicate(documents(spark, []), store).isEmpty()
