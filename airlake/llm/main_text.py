"""The main text of web pages, chosen block by block by a recurrent labeller.

A page is a sequence of leaves (`markup`). Each becomes a vector of its tag path, its hashed words and a few
proportions. A bidirectional LSTM (`lstm`) reads the whole sequence, so that a block is judged by all that comes
before and after it: a one-word paragraph inside the article stays, and a long reader comment below it goes.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.frames import configure_for_text
from airlake.llm.hashing import hash_words
from airlake.llm.layouts import MAIN_TEXT_MARKER, SyntheticPageGenerator
from airlake.llm.lstm import BiLstm
from airlake.llm.markup import (
    PATH_FLAGS,
    BOILERPLATE_MASK,
    CONTENT_MASK,
    ROLE_KEYWORDS,
    PATH_BITS,
    Leaf,
    LeafParser,
    get_parent_block,
)
from airlake.llm.ragged import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    rebatch_by_text_size,
)

SAMPLE_PAGES = 300
SAMPLE_PAGE_CHARS = 100_000
SYNTHETIC_PAGES = 4_000

_WORD_BUCKETS = 64
_OWN_TAG_BITS = 48
_LEAVES_PER_BATCH = 8_000
_LEAVES_PER_EXAMPLE = 500


def build_leaf_features(leaves: Sequence[Leaf]) -> np.ndarray:
    """One row per leaf of a page: its tag path, its own tag, its bag of hashed words, and its proportions."""
    n_bytes = (PATH_BITS + _OWN_TAG_BITS) // 8
    paths = b"".join(
        [
            (leaf.path | PATH_FLAGS[leaf.block.tag] << PATH_BITS).to_bytes(
                n_bytes, "little"
            )
            for leaf in leaves
        ]
    )
    path_vectors = np.unpackbits(
        np.frombuffer(paths, np.uint8).reshape(-1, n_bytes), axis=1, bitorder="little"
    )

    words, n_words = hash_words([leaf.text.encode().lower().split() for leaf in leaves])
    cells = segment_ids(n_words) * _WORD_BUCKETS + (words % _WORD_BUCKETS).astype(
        np.int64
    )
    bags = np.bincount(cells, minlength=len(leaves) * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    ) / (n_words[:, None] + 3)

    containers = [get_parent_block(leaf.block) for leaf in leaves]
    fullest = max(container.n_chars for container in containers) + 1
    headed = {
        container
        for leaf, container in zip(leaves, containers)
        if leaf.block.tag == "h1"
    }
    marked = any(leaf.path & CONTENT_MASK for leaf in leaves)
    everywhere = -1
    for leaf in leaves:
        everywhere &= leaf.path
    proportions = [
        (
            math.log(len(leaf.text)) / 4,
            leaf.link_share,
            leaf.text[-1] in ".!?",
            min(leaf.block.depth, 12) / 6,
            min(leaf.block.depth - leaf.fork, 4) / 2,
            min(leaf.block.depth - next_fork, 4) / 2,
            container.n_chars / fullest,
            get_parent_block(container).n_chars / fullest,
            container in headed,
            get_parent_block(container) in headed,
            marked,
            bool(leaf.path & BOILERPLATE_MASK & ~everywhere),
        )
        for leaf, container, next_fork in zip(
            leaves, containers, [*(leaf.fork for leaf in leaves[1:]), 0]
        )
    ]
    return np.concatenate([path_vectors, bags, proportions], axis=1, dtype=np.float32)


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    built_pages: int = SYNTHETIC_PAGES,
    seed: int = 0,
) -> BiLstm:
    """Train a labeller without hand-made labels, from a bounded sample of the column `html`.

    The sample is at most `sample_pages` pages of at most `SAMPLE_PAGE_CHARS` characters. Those with one `<article>`
    are labelled by their landmarks. The sample's words also fill `built_pages` pages of known make (`layouts`).
    """
    small = pages.select(F.col("html").cast("string").alias("html")).filter(
        F.length("html") <= SAMPLE_PAGE_CHARS
    )
    drawn = small.withColumn("draw", F.xxhash64(F.lit(seed), "html"))
    lowest = [
        row.draw
        for row in drawn.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_pages)
        .collect()
    ]
    chosen = drawn.filter(F.col("draw").isin(lowest)).agg(
        F.sort_array(F.collect_set("html")).alias("sample")
    )

    # In a task NumPy keeps to one thread. For matrices this small, more would only wait for each other.
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = train_labeller(batch["sample"][0].as_py(), built_pages, seed)
            yield pa.record_batch(
                {
                    "shape": [array.shape for array in arrays],
                    "values": list(map(np.ravel, arrays)),
                }
            )

    trained = chosen.mapInArrow(
        train, "shape ARRAY<BIGINT>, values ARRAY<FLOAT>"
    ).collect()
    return BiLstm(
        *(np.array(values, np.float32).reshape(shape) for shape, values in trained)
    )


def train_labeller(
    sample: Sequence[str], built_pages: int = SYNTHETIC_PAGES, seed: int = 0
) -> BiLstm:
    """`fit_labeller` for pages that are at hand. With none, the built pages use stand-in words."""
    parser, examples, words = LeafParser(), [], []
    for page, leaves in zip(sample, map(parser.parse, sample)):
        words += [
            word
            for leaf in leaves
            if leaf.link_share < 0.5
            for word in leaf.text.split()
        ][:2_000]
        labels = [_is_content_by_landmarks(leaf) for leaf in leaves]
        if (
            page.lower().count("<article") == 1
            and any(labels)
            and len(leaves) <= _LEAVES_PER_EXAMPLE
        ):
            examples.append((build_leaf_features(leaves), np.array(labels)))

    maker = SyntheticPageGenerator(
        words + " ".join(ROLE_KEYWORDS.values()).split(), seed
    )
    for _ in range(built_pages):
        if leaves := parser.parse(maker.page()):
            labels = np.array([MAIN_TEXT_MARKER in leaf.text for leaf in leaves])
            for leaf in leaves:
                leaf.text = leaf.text.replace(MAIN_TEXT_MARKER, "") or "."
            examples.append((build_leaf_features(leaves).astype(np.float16), labels))
    return BiLstm.fit(examples, epochs=10, seed=seed)


def _is_content_by_landmarks(leaf: Leaf) -> bool:
    tolerated = (
        PATH_FLAGS["header"] | PATH_FLAGS[".header"] if leaf.block.tag == "h1" else 0
    )
    return (
        bool(leaf.path & PATH_FLAGS["article"])
        and not leaf.path & BOILERPLATE_MASK & ~tolerated
    )


def predict_main_texts(pages: Sequence[str | None], labeller: BiLstm) -> list[str]:
    """The blocks that the labeller keeps of each page, in page order and one to a line."""
    parsed = list(map(LeafParser().parse, pages))
    texts = []
    lengths = np.array([len(leaves) for leaves in parsed], np.int64)
    for some in bounded_slices(lengths, _LEAVES_PER_BATCH):
        vectors = [build_leaf_features(leaves) for leaves in parsed[some] if leaves]
        kept = (
            labeller.logits(np.concatenate(vectors), lengths[some]) > 0
            if vectors
            else np.zeros(0, bool)
        )
        for leaves, of_page in zip(
            parsed[some], np.split(kept, lengths_to_offsets(lengths[some])[1:-1])
        ):
            texts.append(
                "\n".join([leaf.text for leaf in compress(leaves, of_page.tolist())])
            )
    return texts


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """For each row (`page_id`, `url`, `html`): `page_id`, `url`, the main `text`, and its code points `n_chars`.

    The whole page is read, however long or broken, and nothing is shuffled. A page that is null, empty or has no
    article gives an empty text. Null and repeated ids and URLs pass through, other columns are ignored, and no
    rows give no rows.
    """
    weights = configure_for_text(pages.sparkSession).sparkContext.broadcast(
        tuple(labeller)
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, "html"):
            texts = pa.array(
                predict_main_texts(batch["html"].to_pylist(), BiLstm(*weights.value)),
                pa.string(),
            )
            yield batch.drop_columns("html").append_column("text", texts)

    plain = pages.selectExpr(
        "CAST(page_id AS BIGINT)", "CAST(url AS STRING)", "CAST(html AS STRING)"
    )
    extracted = plain.toDF("page_id", "url", "html").mapInArrow(
        extract, "page_id BIGINT, url STRING, text STRING"
    )
    return extracted.withColumn("n_chars", F.char_length("text").cast("bigint"))
