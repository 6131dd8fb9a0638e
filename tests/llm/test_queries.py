"""Test the built-in corpus queries and the pipeline against brute-force results on sample data."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shelfspark.llm import queries
from shelfspark.llm.segments import resolve_tokenizer_path
from shelfspark.llm.token_counts import bpe_to_unigram
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    count_row_occurrences,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.001")


def read_sorted_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return sorted(zip(*(table[column].to_pylist() for column in columns)))


@pytest.fixture(scope="module")
def docs(folder) -> list[tuple]:
    return read_sorted_rows(folder, "documents", "doc_id", "text")


def collect_leading_columns(result_df, expected: list[tuple]) -> list[tuple]:
    return sorted(row[: len(expected[0])] for row in result_df.collect())


def sha256(content: bytes | str) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def build_expected_token_rows(docs: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))
    encoded_docs = [
        np.array([*tokenizer.encode(text or "").ids, 2], "<u4") for _, text, *_ in docs
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc[0], start, len(ids), zlib.crc32(ids))
        for doc, start, ids in zip(docs, starts, encoded_docs)
    ]


def test_source_mix(spark, folder, docs):
    mixed_pdf = queries.source_mix(spark, folder).toPandas()
    assert sorted(zip(mixed_pdf.doc_id, mixed_pdf["size"])) == [
        (doc_id, len(brute_force.words(text))) for doc_id, text in docs
    ]
    by_source = mixed_pdf.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * mixed_pdf["size"].sum()
    )
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()


def test_archived_pages(spark, folder):
    pages = [
        (i, html.encode())
        for i, html in read_sorted_rows(folder, "pages", "page_id", "html")
    ]
    expected = [
        (i, len(payload), hashlib.sha1(payload).hexdigest()) for i, payload in pages
    ]
    assert (
        collect_leading_columns(queries.archived_pages(spark, folder), expected)
        == expected
    )


def test_unigram_token_counts(spark, folder, docs):
    model = bpe_to_unigram(resolve_tokenizer_path(queries.PIECE_MODEL).read_bytes())
    tokenizer = SentencePieceProcessor(model_proto=model)
    expected = [
        (i, len(text.encode()), len(tokenizer.encode(text))) for i, text in docs
    ]
    assert (
        collect_leading_columns(queries.unigram_token_counts(spark, folder), expected)
        == expected
    )


def test_personal_data_spans(spark, folder, docs):
    expected = []
    for doc_id, text in docs:
        pii_spans = brute_force.find_basic_pii(text)
        counts = (
            sum(span[0] == pii_type for span in pii_spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        expected.append(
            (doc_id, *counts, sha256(",".join("%s:%d:%d" % span for span in pii_spans)))
        )
    assert (
        collect_leading_columns(queries.personal_data_spans(spark, folder), expected)
        == expected
    )


def test_repeated_strings(spark, folder, docs):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.find_repeated_spans(
            docs
        )
    ]
    assert (
        collect_leading_columns(queries.repeated_strings(spark, folder), expected)
        == expected
    )


def test_benchmark_overlap(spark, folder, docs):
    benchmark_items = read_sorted_rows(folder, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids, _ in brute_force.contamination(
            docs, benchmark_items
        )
    ]
    assert (
        collect_leading_columns(queries.benchmark_overlap(spark, folder), expected)
        == expected
    )


def test_token_id_shards(spark, folder, docs):
    assert sorted(
        queries.token_id_shards(spark, folder).collect()
    ) == build_expected_token_rows(docs)


def test_quality_verdicts(spark, folder, docs):
    metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in metrics]
    quality_df = queries.quality_verdicts(spark, folder)
    assert collect_leading_columns(quality_df, expected) == expected
    assert quality_df.where("base_failed AND kept").isEmpty()


def test_repeated_paragraphs(spark, folder, docs):
    rows_by_id = {
        row.doc_id: row for row in queries.repeated_paragraphs(spark, folder).collect()
    }
    deduplicated_texts = dict(brute_force.deduplicate_paragraphs(docs, 20))
    for doc_id, n_bytes, repeated_spans, _ in brute_force.find_repeated_spans(docs):
        row = rows_by_id[doc_id]
        assert row.n_removed_bytes == n_bytes - len(row.text.encode())
        assert len(row.text) <= len(deduplicated_texts[doc_id])
        assert repeated_spans or row.text == deduplicated_texts[doc_id]


def test_near_duplicate_documents(spark, folder, docs):
    expected = [
        (*row, row[0] == row[2]) for row in brute_force.near_duplicates(docs, 4)
    ]
    assert (
        collect_leading_columns(
            queries.near_duplicate_documents(spark, folder), expected
        )
        == expected
    )


def write_corpus(spark, folder, rows: list[tuple], benchmark_text: str) -> str:
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # With 3:1 weights, the first source is sampled for two epochs and the second for one.
    valid_rows = [
        (i, generate_text(i, 100), "a" if i < 10 else None) for i in range(20)
    ]
    benchmark_text = generate_text(50, 12)
    rejected_rows = [
        (30, "too short"),
        (31, replace_random_words(valid_rows[3][1], 1, 1)),
        (32, f"{generate_text(32, 40)} {benchmark_text}"),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        [*valid_rows, valid_rows[0], *rejected_rows, *EDGE_CASE_ROWS[:6]],
        benchmark_text,
    )
    result_df = corpus_pipeline.run(spark, folder)
    assert count_row_occurrences(result_df, *result_df.columns) == Counter(
        build_expected_token_rows(sorted(valid_rows + valid_rows[:10]))
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [], "question")
        ).collect()
        == []
    )
