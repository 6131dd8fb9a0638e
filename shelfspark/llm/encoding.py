"""Encode texts as token IDs with the ``tokenizers`` library."""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfspark.llm import batches
from shelfspark.llm.segments import SegmentCache

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_BATCH_BYTES = 1 << 16
_WORDS_PER_CALL = 50
# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_BREAKS, _STOPS = " \n", ".,"


class Encoder:
    """Wrapper around a tokenizer's JSON definition, deserialized lazily once per worker.

    Plain byte-level BPE tokenizers encode each distinct word once and cache the result. All other
    tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._by_words = _is_plain_byte_level(config)
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into flat token IDs and per-text offsets, adding no special tokens."""
        if not self._by_words:
            ids = self._encode_whole(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, bounds = batches.pack_binary(texts)
        is_boundary = self._starts_word(data, bounds)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        ids = self._memo.look_up(data, word_bounds)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(self._encode_words, _TOKEN_IDS_TYPE)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        id_to_token |= self._added
        return np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        def encode_chunk(row_slice: slice) -> pa.Array:
            chunk = texts[row_slice].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

        encoded_chunks = map(
            encode_chunk,
            batches.iter_chunk_slices(batches.pack_binary(texts)[1], _BATCH_BYTES),
        )
        return pa.concat_arrays([pa.array([], _TOKEN_IDS_TYPE), *encoded_chunks])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them where safe to amortize the per-text overhead."""
        data, bounds = batches.pack_binary(words)
        needs_split = ~self._starts_word(data, bounds)[bounds]
        needs_split[::_WORDS_PER_CALL] = True
        ids = self._encode_whole(
            batches.unpack_binary(data, bounds[needs_split])
        ).values
        token_bounds = batches.lengths_to_bounds(self._token_bytes[ids.to_numpy()])
        return batches.to_list_array(ids, np.searchsorted(token_bounds, bounds))

    def _starts_word(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of offsets where the byte-level pre-tokenizer splits in any context.

        These are the last space or newline before a word, and a period or comma right after an
        ASCII letter.
        """
        added_lead_bytes = b"".join(content[:1] for content in self._added.values())
        whitespace = _find_byte_positions(data[:-1], _BREAKS)
        punctuation = _find_byte_positions(data[1:], _STOPS) + 1
        is_start = np.zeros(len(data) + 1, bool)
        is_start[whitespace] = ~_is_in_byte_set(
            data[whitespace + 1], _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        is_start[punctuation] = _is_in_byte_set(
            data[punctuation - 1], string.ascii_letters.encode()
        )
        # Never split at a text's last byte, since the lookahead byte belongs to the next text.
        is_start[bounds[1:] - 1] = False
        return is_start


def _is_plain_byte_level(config: dict) -> bool:
    """Check that text is split only by the byte-level regex and that tokens cover every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")

    def is_within_word(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and set(token["content"]).isdisjoint(
            _BREAKS + _STOPS
        )

    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and all(map(is_within_word, config["added_tokens"]))
    )


def _find_byte_positions(data: np.ndarray, characters: str) -> np.ndarray:
    return np.concatenate(
        [np.flatnonzero(data == byte) for byte in characters.encode()]
    )


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]
