import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from shelfspark.llm.segments import resolve_tokenizer_path
from shelfspark.llm.token_counts import PieceCounter, bpe_to_unigram, count_tokens
from tests.llm.corpora import EDGE_CASE_ROWS, documents, count_row_occurrences

# Serialized protobuf fields of a SentencePiece model: the unigram model type and the <unk> piece.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"
UNKNOWN_PIECE = b"\x0a\x09\x0a\x05<unk>\x18\x02"


def build_unigram_model(scores: dict[str, float]) -> bytes:
    def encode_field(content: bytes) -> bytes:
        return b"\x0a" + bytes([len(content)]) + content

    pieces = (
        encode_field(encode_field(p.encode()) + b"\x15" + struct.pack("<f", s))
        for p, s in scores.items()
    )
    return UNKNOWN_PIECE + b"".join(pieces) + UNIGRAM_TRAINER_SPEC


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "abc": -2, "cd": -1}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


def test_unknown_characters_count_per_byte_with_fallback_and_per_run_without():
    assert PieceCounter({"a": -1}, byte_fallback=True).count("é𝔘aé") == 9
    assert PieceCounter({"a": -1}, byte_fallback=False).count("é𝔘aé") == 3


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_sentencepiece_with_tied_scores_and_unknown_characters(seed):
    rng = random.Random(seed)
    pieces = {"".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(25)} | {
        "▁"
    }
    scores = {piece: -float(rng.randint(1, 4)) for piece in sorted(pieces)}
    tokenizer = SentencePieceProcessor(model_proto=build_unigram_model(scores))
    counter = PieceCounter(scores, byte_fallback=False)
    for _ in range(300):
        text = "".join(rng.choices("aabbcéz", k=rng.randint(1, 14)))
        assert counter.count(tokenizer.normalize(text)) == len(
            tokenizer.encode(text)
        ), text


def test_document_token_counts_match_sentencepiece_on_pretrained_vocabulary(spark):
    model = bpe_to_unigram(resolve_tokenizer_path("piece_bpe_32k.model").read_bytes())
    tokenizer = SentencePieceProcessor(model_proto=model)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "The quick brown fox,\nit's <s> 1234 ▁ times!"),
        (2, " "),
    ]
    counts_df = count_tokens(documents(spark, rows), model)
    expected = [
        (i, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for i, text in rows
    ]
    assert count_row_occurrences(counts_df, "doc_id", "n_bytes", "n_tokens") == Counter(
        expected
    )
    assert count_tokens(documents(spark, []), model).collect() == []


def test_pieces_can_span_word_boundaries(spark):
    model = build_unigram_model({"▁": -1, "a": -1, "b": -1, "▁a▁b": -1})
    assert count_row_occurrences(
        count_tokens(documents(spark, [(1, "a b a")]), model), "n_tokens"
    ) == {(3,): 1}
