"""Test that files written by executors are read back correctly after task failures and retries."""

import os

from pyspark import TaskContext
from pyspark.sql.functions import lit

from shelfspark.llm import files, token_shards, warc
from shelfspark.llm.queries import CRAWLED_AT, tokenize_to_shards
from tests.llm.corpora import documents, generate_text, count_row_occurrences

ROWS = [(i, generate_text(i % 20, 200)) for i in range(60)]


def fail_first_attempt(writer):
    """Wrap a writer so the worker crashes on each task's first attempt, after writing its files."""

    def write_then_crash(*args):
        yield from writer(*args)
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    return write_then_crash


def count_orphaned_files(spark, output_dir, suffix: str) -> int:
    return (
        len(list(output_dir.glob(f"*{suffix}")))
        - files.read_manifest(spark, str(output_dir)).count()
    )


def test_ignores_token_shards_from_failed_attempts(spark, tmp_path, monkeypatch):
    docs_df = documents(spark, ROWS)
    expected = sorted(
        tokenize_to_shards(docs_df, str(tmp_path / "undisturbed")).collect()
    )
    monkeypatch.setattr(
        token_shards, "_write_shards", fail_first_attempt(token_shards._write_shards)
    )
    assert (
        sorted(tokenize_to_shards(docs_df, str(tmp_path / "retried")).collect())
        == expected
    )
    assert count_orphaned_files(spark, tmp_path / "retried", ".tokens") > 0


def test_ignores_archives_from_failed_attempts(spark, tmp_path, monkeypatch):
    pages_df = (
        documents(spark, ROWS)
        .select("doc_id", "source", "text")
        .toDF("page_id", "url", "html")
    )
    monkeypatch.setattr(
        warc, "_write_archives", fail_first_attempt(warc._write_archives)
    )
    warc.write_archives(pages_df, str(tmp_path), lit(CRAWLED_AT))
    records_df = warc.read_records(spark, str(tmp_path))
    expected = {(i, 40 + i % 20 if i < 40 else None): 1 for i, _ in ROWS}
    assert count_row_occurrences(records_df, "page_id", "refers_to") == expected
    assert count_orphaned_files(spark, tmp_path, ".warc.gz") > 0
