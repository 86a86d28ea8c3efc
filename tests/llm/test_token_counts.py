from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from fourfold.llm import queries
from fourfold.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.support import (
    make_documents,
    sort_nulls_first,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows

vocabulary_strategy = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


@given(
    vocabulary_strategy, vocabulary_strategy, st.text("abc", min_size=1, max_size=14)
)
def test_automaton_agrees_with_greedy_longest_match(
    initial_pieces, continuation_pieces, word
):
    count, remaining = 0, word
    while remaining:
        matches = list(
            filter(
                remaining.startswith, continuation_pieces if count else initial_pieces
            )
        )
        count, remaining = (
            (count + 1, remaining[max(map(len, matches)) :]) if matches else (0, "")
        )
    assert (
        WordPieceCounter(initial_pieces, continuation_pieces).count_word(word) == count
    )


def test_counts_match_huggingface_tokenizers(spark, small_tables):
    path = queries.tokenizer_file(queries.PIECE_MODEL)
    pieces = SentencePieceProcessor(model_file=path).id_to_piece(
        list(range(259, 32_000))
    )
    vocab = [
        "[UNK]",
        *(piece[1:] if piece[0] == "▁" else f"##{piece}" for piece in pieces),
    ]
    reference = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(vocab)})
    )
    reference.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def get_expected_counts(rows):
        encodings = ((doc_id, reference.encode(text or "")) for doc_id, text in rows)
        return sort_nulls_first(
            (doc_id, len(set(e.word_ids)), len(e), e.ids.count(0))
            for doc_id, e in encodings
        )

    rows = make_edge_case_rows(generate_text(50_000, 0), "«Quoted» $5 a+b—c")
    counts_df = count_tokens(make_documents(spark, rows), WordPieceCounter.load(path))
    assert collect_sorted_rows(counts_df) == get_expected_counts(rows)
    corpus_rows = collect_sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.word_piece_counts(spark, small_tables)
    ) == get_expected_counts(corpus_rows)


def test_counter_from_vocab_file_handles_very_long_words_and_empty_table(
    spark, tmp_path
):
    (tmp_path / "vocab.txt").write_text("a\n##aa\n##a\n##aaab\n")
    counter = WordPieceCounter.load(str(tmp_path / "vocab.txt"))
    docs_df = make_documents(spark, [(1, "a" * 500_001), (2, "a" * 500_000 + "c a")])
    assert collect_sorted_rows(count_tokens(docs_df, counter)) == [
        (1, 1, 250_001, 0),
        (2, 2, 2, 1),
    ]
    assert count_tokens(make_documents(spark, []), counter).collect() == []
