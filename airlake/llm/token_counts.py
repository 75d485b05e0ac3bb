"""Linear-time WordPiece token counting without materializing the tokens.

Greedy WordPiece tokenization matches the longest piece at the start of a word, then the longest continuation, and
so on. A naive implementation backtracks after every piece. Here each node of the vocabulary trie stores what to do
when no edge matches: the number of completed pieces (*failure pops*) and the node at which matching resumes (its
*failure link*). See Song et al., "Fast WordPiece Tokenization", 2021.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from airlake.llm.frames import select_id_and_text
from airlake.llm.ragged import rebatch_by_text_size, to_utf8_bytes

CONTINUATION_PREFIX = "##"

_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_LINK = -1
_WORDS_REMEMBERED = 300_000
_LONGEST_REMEMBERED = 32


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece `.model`. Continuations start with `##`."""
    if not path.endswith(".model"):
        return [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
    model = SentencePieceProcessor(model_file=path)
    regular_ids = (
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    )
    pieces = set()
    for piece in map(model.id_to_piece, regular_ids):
        text = piece.removeprefix("▁")
        if text and "▁" not in text and not text.startswith(CONTINUATION_PREFIX):
            pieces.add(text if piece != text else CONTINUATION_PREFIX + text)
            # SentencePiece can start a word with any character by emitting a standalone word-boundary marker first.
            if len(text) == 1:
                pieces.add(text)
    return sorted(pieces)


class PieceAutomaton(NamedTuple):
    """A trie over the UTF-8 bytes of the pieces, with one root for word starts and one for continuations."""

    edges: list[dict[int, int]]
    links: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> "PieceAutomaton":
        """Build the trie, then compute failure links and pop counts breadth-first."""
        edges, terminal_nodes = [{}, {}], set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
            for byte in piece.encode()[len(CONTINUATION_PREFIX) * is_continuation :]:
                if byte not in edges[node]:
                    edges[node][byte] = len(edges)
                    edges.append({})
                node = edges[node][byte]
            terminal_nodes.add(node)

        links = [_NO_LINK] * len(edges)
        popped = [0] * len(edges)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    links[node], popped[node] = _CONTINUATION_ROOT, 1
                    continue
                fallback, n_popped = links[parent], popped[parent]
                while fallback != _NO_LINK and byte not in edges[fallback]:
                    fallback, n_popped = links[fallback], n_popped + popped[fallback]
                if fallback != _NO_LINK:
                    links[node], popped[node] = edges[fallback][byte], n_popped
        return cls(edges, links, popped)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching fails."""
        edges, links, popped = self
        node, n_pieces = _WORD_ROOT, 0
        for byte in word:
            while (next_node := edges[node].get(byte)) is None:
                n_pieces += popped[node]
                if (node := links[node]) == _NO_LINK:
                    return 0
            node = next_node
        while node != _CONTINUATION_ROOT:
            n_pieces += popped[node]
            if (node := links[node]) == _NO_LINK:
                return 0
        return n_pieces


class _TokenCountCache(dict):
    """Bounded cache of token counts for short words. Frequent words appear early, so no eviction is needed."""

    def __init__(self, automaton: PieceAutomaton):
        self._count = automaton.count

    def __missing__(self, word: bytes) -> int:
        n_pieces = self._count(word)
        if len(self) < _WORDS_REMEMBERED and len(word) <= _LONGEST_REMEMBERED:
            self[word] = n_pieces
        return n_pieces


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each (`doc_id`, `text`) row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized is unknown and
    counts as one token. All counts are zero for null or empty text. Null and duplicate ids pass through, other
    columns are ignored, and empty input produces empty output.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        tuple(PieceAutomaton.of(vocabulary))
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_pieces = _TokenCountCache(
            PieceAutomaton(*broadcast_tables.value)
        ).__getitem__
        for batch in rebatch_by_text_size(batches):
            counts = [
                list(map(count_pieces, text.split()))
                for text in to_utf8_bytes(batch["text"])
            ]
            n_unknown = [piece_counts.count(0) for piece_counts in counts]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": [len(piece_counts) for piece_counts in counts],
                    "n_tokens": [
                        sum(piece_counts) + unknown
                        for piece_counts, unknown in zip(counts, n_unknown)
                    ],
                    "n_unknown": n_unknown,
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens,
        "doc_id BIGINT, n_words BIGINT, n_tokens BIGINT, n_unknown BIGINT",
    )
