"""Tests comparing the WordPiece automaton with a reference greedy implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from airlake.llm.queries import WORD_PIECE_VOCABULARY, resolve_tokenizer_path
from airlake.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from tests.builders import rows_of
from tests.llm.samples import TextGenerator, documents

WORD_PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("abéè", min_size=1, max_size=5)
).map("".join)


def count_tokens_greedy(word: str, vocabulary: set[str]) -> int:
    n_pieces, prefix = 0, ""
    while word:
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary),
            None,
        )
        if length is None:
            return 0
        word, n_pieces, prefix = word[length:], n_pieces + 1, "##"
    return n_pieces


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(WORD_PIECES, max_size=40),
    st.lists(st.text("abéè", min_size=1, max_size=12)),
    st.booleans(),
)
def test_counts_equal_greedy_longest_match(vocabulary, words, with_letters):
    vocabulary |= {"a", "b", "##a", "##b", "##é"} if with_letters else set()
    automaton = PieceAutomaton.of(vocabulary)
    assert [automaton.count(word.encode()) for word in words] == [
        count_tokens_greedy(word, vocabulary) for word in words
    ]


def test_document_token_counts_match_word_piece_tokenizer(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(WORD_PIECE_VOCABULARY))
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    reference_tokenizer = models.WordPiece(piece_to_id, max_input_chars_per_word=10_000)
    texts = [
        None,
        "",
        " \n",
        "Unbelievably, naïve\ttokenizers!",
        "ok \U0010fffd ok",
        "x" * 900,
        TextGenerator().text(50_000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        token_ids = [
            token.id
            for word in (text or "").split()
            for token in reference_tokenizer.tokenize(word)
        ]
        expected.append(
            (doc_id, len((text or "").split()), len(token_ids), token_ids.count(0))
        )
    assert sorted(
        rows_of(count_tokens(documents(spark, rows), vocabulary)), key=repr
    ) == sorted(expected, key=repr)


def test_supports_plain_text_vocabulary_file(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##do\n##ing\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    assert rows_of(
        count_tokens(documents(spark, [(1, "undoing undone")]), vocabulary)
    ) == [(1, 2, 4, 1)]
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()
