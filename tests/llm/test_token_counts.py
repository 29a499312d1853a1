from __future__ import annotations

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from comeback.llm import queries, words
from comeback.llm.token_counts import (
    UNKNOWN,
    LongestMatchAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def count_tokens_greedily(word: bytes, pieces: set[bytes]) -> int:
    remaining, n_pieces = b" " + word, 0
    while remaining:
        match_length = next(
            (n for n in range(len(remaining), 0, -1) if remaining[:n] in pieces), None
        )
        if match_length is None:
            return UNKNOWN
        remaining, n_pieces = remaining[match_length:], n_pieces + 1
    return n_pieces


@settings(deadline=None, max_examples=300)
@given(
    st.sets(st.from_regex(rb" ?[ab]{1,4}| ", fullmatch=True), max_size=14),
    st.lists(st.from_regex(rb"[ab]{1,12}", fullmatch=True), max_size=8),
)
def test_automaton_counts_match_greedy_tokenization(pieces, sample_words):
    automaton = LongestMatchAutomaton(pieces)
    assert [automaton.count(word) for word in sample_words] == [
        count_tokens_greedily(word, pieces) for word in sample_words
    ]


def test_edge_case_counts_match_wordpiece_model_with_small_cache(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "MAX_CACHED_WORDS", 50)
    vocabulary = [
        "[UNK]",
        "a",
        "##a",
        "##aaa",
        "##b",
        "##.",
        "ther",
        *SYLLABLES,
        *(f"##{syllable}" for syllable in SYLLABLES),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), "utf-8")
    model = WordPiece.from_file(
        str(tmp_path / "vocab.txt"), max_input_chars_per_word=10**6
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS[:-2], "a" * 300, generate_text(30_000, 0)]),
        (3, "one"),
        (None, "ab"),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = [
            token.id for word in split_words(text) for token in model.tokenize(word)
        ]
        expected.append(
            (doc_id, len(split_words(text)), len(token_ids), token_ids.count(0))
        )
    pieces = read_word_pieces(str(tmp_path / "vocab.txt"))
    assert collect_sorted_rows(
        count_tokens(add_conflicting_columns(make_documents(spark, rows)), pieces)
    ) == sort_rows(expected)
    assert count_tokens(make_documents(spark, []), pieces).count() == 0
    assert LongestMatchAutomaton(pieces).count(b"a" * 300_001) == 100_001


def test_word_piece_counts_query_matches_reference_on_sample_corpus(spark, data_root):
    corpus_dir = data_root / "sf0.001"
    pieces = set(read_word_pieces(words.get_vocabulary_path(queries.WORD_PIECES_FILE)))
    expected = []
    for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist():
        counts = [
            count_tokens_greedily(word.encode(), pieces)
            for word in split_words(row["text"])
        ]
        expected.append((row["doc_id"], len(counts), sum(counts), 0))
    assert collect_sorted_rows(
        queries.word_piece_counts(spark, str(corpus_dir))
    ) == sorted(expected)
