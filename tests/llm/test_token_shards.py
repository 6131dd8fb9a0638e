import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfspark.llm import segments
from shelfspark.llm.encoding import Encoder
from shelfspark.llm.segments import resolve_tokenizer_path
from shelfspark.llm.token_shards import Shard, write_token_shards
from shelfspark.llm.wavelet import WaveletMatrix
from tests.llm.brute_force import rank
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    count_row_occurrences,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCES = {
    "empty": [],
    "one symbol": [7] * 512,
    "two symbols": [0, 70_000] * 300,
    "skewed": np.random.default_rng(1).zipf(1.3, 20_000) % 50_000,
    "long codes": np.random.default_rng(2).permutation(
        np.repeat(range(19), 2 ** np.arange(19))
    ),
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_deserialized_wavelet_matrix_queries_match_original_sequence(name):
    sequence = np.array(SEQUENCES[name], np.uint32)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(sequence).to_bytes())
    assert np.array_equal(matrix.decode(), sequence)
    assert np.array_equal(matrix.access(np.arange(len(sequence))), sequence)
    starts, ends = np.sort(
        np.random.default_rng(3).integers(0, len(sequence) + 1, (2, 50)), axis=0
    )
    for symbol in [*np.unique(sequence)[:20], 49_999_999]:
        positions = np.flatnonzero(sequence == symbol)
        assert np.array_equal(matrix.occurrences(symbol), positions)
        expected = np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        assert np.array_equal(matrix.count(symbol, starts, ends), expected)


def test_wavelet_matrix_size_is_close_to_entropy_bound():
    sequence = np.array(SEQUENCES["long codes"], np.uint32)
    assert 8 * len(WaveletMatrix.of(sequence).to_bytes()) < 2.05 * len(sequence)


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(segments, "_MEMORY_BYTES", 20_000)
    rng = random.Random(1)
    tokenizer_json = resolve_tokenizer_path(name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)
    fragments = [
        *"  \n\n\t\r.,'!1aé漢\x00\x1c\x85\xa0 　",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    for _ in range(10):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rows = EDGE_CASE_ROWS + [
        (i * 7 % 200, f"the {generate_text(i, i % 30)}") for i in range(200)
    ]
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    docs_df = documents(spark, rows)
    shards = write_token_shards(
        docs_df,
        output_dir,
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        END_ID,
        shard_bytes=3000,
    )
    return rows, shards, sorted(shards.documents().collect(), key=lambda row: row.start)


def test_documents_round_trip_in_id_order_with_eos_tokens(written):
    rows, _, stored_docs = written
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)))
    expected = [(i, (*tokenizer.encode(text or "").ids, END_ID)) for i, text in rows]
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored_docs
    ) == Counter(expected)
    assert [row.doc_id for row in stored_docs] == sorted((i for i, _ in rows), key=rank)
    assert [row.start for row in stored_docs] == [
        0,
        *(row.start + row.n_tokens for row in stored_docs[:-1]),
    ]


def test_shards_count_locate_and_fetch_tokens(spark, written):
    _, shards, stored_docs = written
    tokens = [
        (int(token), row.start + offset, row.doc_id, offset)
        for row in stored_docs
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4"))
    ]
    query_ids = [END_ID, tokens[0][0], 50_000]
    occurrences = [token for token in tokens if token[0] in query_ids]
    assert count_row_occurrences(
        shards.occurrences(query_ids), "token_id", "position", "doc_id", "offset"
    ) == Counter(occurrences)
    totals = (
        shards.counts(query_ids)
        .groupBy("token_id", "doc_id")
        .sum("n_occurrences")
        .collect()
    )
    assert {row[:2]: row[2] for row in totals} == Counter(
        (t, doc_id) for t, _, doc_id, _ in occurrences
    )

    query_positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(p,) for p in [*query_positions, 0, -1, None, len(tokens)]], "position long"
    )
    assert count_row_occurrences(
        shards.tokens_at(positions_df), "token_id", "position"
    ) == {tokens[p][:2]: 1 for p in query_positions}


def test_rejects_corrupt_shard():
    tokens = WaveletMatrix.of(np.array([5, 6, 2], np.uint32))
    content = Shard(pa.array([1]), np.array([0, 3]), tokens).to_bytes()
    # Simulate corruption by overwriting one byte.
    with pytest.raises(ValueError, match="damaged"):
        Shard.from_bytes(content[:-9] + b"\xff" + content[-8:])


def test_empty_input_yields_no_shards_and_ignores_files_not_in_manifest(
    spark, tmp_path
):
    (tmp_path / "left-by-a-lost-executor.tokens").write_bytes(b"half a shard")
    shards = write_token_shards(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        END_ID,
    )
    assert shards.documents().collect() == []
