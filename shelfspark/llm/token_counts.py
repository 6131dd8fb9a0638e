"""Count a unigram tokenizer's tokens without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text, ordered by end position. The
Viterbi recurrence then needs only two values per position: the score of the best segmentation up to
that position, and its token count. No backpointers or token ids are stored.
"""

import math
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from shelfspark.llm import batches
from shelfspark.llm.columns import utf8_bytes
from shelfspark.llm.rows import doc_id
from shelfspark.llm.segments import CHUNK_BYTES, SegmentCache

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0
# Model protobuf bytes: the tag of a piece's score, and a field that sets the model type to unigram.
_SCORE_TAG = b"\x15"
_UNIGRAM_TYPE = b"\x12\x02\x18\x01"


class PieceCounter:
    """Count-only Viterbi search that follows SentencePiece's rules.

    Score ties are broken in favour of the longest last piece. An out-of-vocabulary character may be
    treated as unknown. With ``byte_fallback`` it counts as one token per byte; otherwise a run of
    consecutive unknown characters counts as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._scores = scores
        self._byte_fallback = byte_fallback
        self._unknown_score = float(
            np.float32(min(scores.values())) - np.float32(UNKNOWN_PENALTY)
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        """Return the number of tokens in the best segmentation of a normalised text."""
        best_scores = [0.0]
        counts = [0]
        unknown_ends = set()

        def finalize_position(position: int) -> None:
            """Try the unknown-character fallback once all pieces ending here have been scored."""
            character = text[position - 1]
            score = best_scores[position - 1] + self._unknown_score
            if position == len(best_scores) or (
                character not in self._scores and score > best_scores[position]
            ):
                follows_unknown = position - 1 in unknown_ends
                n_tokens = (
                    len(character.encode())
                    if self._byte_fallback
                    else int(not follows_unknown)
                )
                best_scores[position:], counts[position:] = [score], [
                    counts[position - 1] + n_tokens
                ]
                unknown_ends.add(position)

        end, min_length = 0, 1
        # Pieces with the same end arrive longest first, so replace only on a strictly better score.
        for last_index, (length, piece_score) in self._automaton.iter(text):
            if last_index >= end:
                if min_length > 1 or last_index > end:
                    for position in range(end + (min_length == 1), last_index + 1):
                        finalize_position(position)
                end = last_index + 1
                best_scores.append(best_scores[end - length] + piece_score)
                counts.append(counts[end - length] + 1)
            elif (score := best_scores[end - length] + piece_score) > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
            min_length = length
        for position in range(end + (min_length == 1), len(text) + 1):
            finalize_position(position)
        return counts[-1]


class _LazyModel:
    """A SentencePiece model that is deserialized lazily, once per worker."""

    def __init__(self, model_proto: bytes):
        self._content = model_proto

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _scores(self) -> dict[str, float]:
        model = self._processor
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        )
        return {model.id_to_piece(i): model.get_score(i) for i in normal_ids}

    @cached_property
    def _words_stand_alone(self) -> bool:
        has_cross_word_piece = any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self._scores
        )
        return SPACE_MARKER in self._scores and not has_cross_word_piece

    @cached_property
    def _memo(self) -> SegmentCache:
        byte_fallback = any(map(self._processor.is_byte, range(len(self._processor))))
        counter = PieceCounter(self._scores, byte_fallback)

        def count_segment_tokens(segments: pa.Array) -> pa.Array:
            return pa.array(
                map(counter.count, segments.cast(pa.string()).to_pylist()), pa.int32()
            )

        return SegmentCache(count_segment_tokens, pa.int32())

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalised = [
            self._processor.normalize(text) if text else b"" for text in texts
        ]
        data, bounds = batches.pack_binary(pa.array(normalised, pa.binary()))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._words_stand_alone and len(data) > 2:
            first, second, third = SPACE_MARKER.encode()
            is_boundary[:-3] = (
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        cumulative_counts = batches.lengths_to_bounds(
            self._memo.look_up(data, segment_bounds).to_numpy()
        )
        return np.diff(cumulative_counts[np.searchsorted(segment_bounds, bounds)])


def bpe_to_unigram(bpe_model: bytes) -> bytes:
    """Convert a SentencePiece BPE model to a unigram model with the same pieces and ids.

    A BPE model stores ranks instead of probabilities, so each piece is scored by Zipf's law. Scores
    are rounded to multiples of 1/64, which sum exactly in single precision.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=bpe_model)
    model, offset = bytearray(bpe_model), 0
    for rank in range(len(processor)):
        score_prefix = processor.id_to_piece(rank).encode() + _SCORE_TAG
        offset = bpe_model.index(score_prefix, offset) + len(score_prefix)
        score = -math.log((rank + 1) * math.log(len(processor)))
        struct.pack_into("<f", model, offset, round(64 * score) / 64)
    return bytes(model) + _UNIGRAM_TYPE


def count_tokens(docs: DataFrame, unigram_model: bytes) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` and ``n_tokens``, excluding BOS and EOS tokens.

    ``unigram_model`` is a serialized SentencePiece model, whose normaliser is applied to the text.
    Scores are summed exactly, whereas SentencePiece rounds its running sum to single precision.
    With finer-grained scores than ``bpe_to_unigram`` produces, near-ties may therefore resolve
    differently. User-defined pieces are scored like any other piece.

    Null or empty text has zero tokens. Rows are processed independently without a shuffle, so
    duplicate rows and null ids pass through. Other columns are ignored, and empty input produces
    empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(_LazyModel(unigram_model))
    texts = docs.select(doc_id(), utf8_bytes("text").alias("text"))
    schema = "doc_id long, n_bytes long, n_tokens long"
    return batches.map_batches(texts, partial(_count_batch_tokens, model), schema)


def _count_batch_tokens(
    model: Broadcast, rows: Iterator[pa.RecordBatch]
) -> Iterator[batches.Columns]:
    for chunk in batches.iter_text_chunks(rows, CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        n_bytes = [len(text) for text in texts]
        yield {
            "doc_id": chunk["doc_id"],
            "n_bytes": n_bytes,
            "n_tokens": model.value.count(texts),
        }
