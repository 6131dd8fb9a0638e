import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfspark.llm.capture_index import build_capture_index, url_key
from shelfspark.llm.loser_tree import merge_runs
from shelfspark.llm.warc import fetch_records, read_records, write_archives
from tests.llm.corpora import generate_text, table, count_row_occurrences

# Falls in the daylight saving time gap of the test time zone.
CRAWL_TIME = datetime(2024, 3, 10, 2, 30)


def round_trip_warc(spark, output_dir, rows: list[tuple], **options):
    pages_df = table(
        spark,
        page_id=pa.array([row[0] for row in rows], pa.int64()),
        url=pa.array([row[1] for row in rows], pa.string()),
        html=pa.array([row[2] for row in rows], pa.string()),
        time=pa.array([row[3] and str(row[3]) for row in rows], pa.string()),
    )
    write_archives(pages_df, str(output_dir), col("time"), **options)
    return read_records(spark, str(output_dir))


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = generate_text(1, 100_000)
    # A payload that imitates the end of one record and the start of another.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00"
    cases = [
        (1, large_html, 3),
        (1, large_html, 3),
        (None, large_html, 3),
        (3, large_html, None),
        (3, large_html, None),
        (4, small_html, None),
        (5, small_html, None),
        (6, None, None),
        (7, "", None),
        (-8, fake_boundary, None),
        (9, huge_html, None),
    ]
    records_df = round_trip_warc(
        spark,
        tmp_path,
        [(i, "http://a.example/", html, CRAWL_TIME) for i, html, _ in cases],
    )
    expected = Counter()
    for page_id, html, refers_to in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if refers_to else ("response", payload)
        )
        expected[
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            stored_payload,
        ] += 1
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert count_row_occurrences(records_df, *columns) == expected
    assert (
        count_row_occurrences(
            fetch_records(build_capture_index(records_df), str(tmp_path)), *columns
        )
        == expected
    )

    lines = b"".join(
        gzip.decompress(f.read_bytes()) for f in tmp_path.glob("*.warc.gz")
    ).split(b"\r\n")
    referenced_ids = {
        line.split()[1] for line in lines if line.startswith(b"WARC-Refers-To:")
    }
    assert len(referenced_ids) == 1
    assert b"WARC-Record-ID: " + referenced_ids.pop() in lines


def test_sanitizes_urls_and_timestamps_in_headers(spark, tmp_path):
    rows = [
        (1, None, "a", None),
        (2, "", "a", CRAWL_TIME),
        (3, "http://é.example/a b\r\nX: y", "a", CRAWL_TIME),
    ]
    assert set(
        count_row_occurrences(
            round_trip_warc(spark, tmp_path, rows), "page_id", "url", "fetched_at"
        )
    ) == {
        (1, None, datetime(1970, 1, 1)),
        (2, "", CRAWL_TIME),
        (3, "http://é.example/a%20b%0D%0AX:%20y", CRAWL_TIME),
    }


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "https://WWW.Shop.Example.com:443/A?b=2&a=1#top": "com,example,shop)/a?a=1&b=2",
        "http://user@shop.example.com/a?a=1&b=2": "com,example,shop)/a?a=1&b=2",
        "http://example.com:8080": "com,example:8080)/",
        "example.com?": "com,example)/",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_index_keeps_global_order_and_capture_numbers_across_merges(
    spark, tmp_path, many_partitions
):
    rng = random.Random(1)
    paths = ["hot" if i % 3 == 0 else f"p{rng.randint(0, 120)}" for i in range(900)]
    times = [CRAWL_TIME + timedelta(seconds=rng.randint(0, 40) / 4) for _ in paths]
    rows = [(i - 450, f"http://a.example/{paths[i]}", "", times[i]) for i in range(900)]
    index_df = build_capture_index(
        round_trip_warc(spark, tmp_path, rows, archive_bytes=20_000), merge_rows=60
    )
    capture_counts, expected = Counter(), []
    for position, (path, time, page_id) in enumerate(
        sorted(zip(paths, times, range(-450, 450)))
    ):
        capture_counts[path] += 1
        expected.append(
            (position, f"example,a)/{path}", time, page_id, capture_counts[path])
        )
    columns = ("position", "url_key", "fetched_at", "page_id", "capture_number")
    assert count_row_occurrences(index_df, *columns) == Counter(expected)


@pytest.mark.parametrize("n_runs", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merge_is_stable(n_runs):
    rng = random.Random(n_runs)
    run_types = [rng.choice([int, float]) for _ in range(n_runs)]
    runs = [
        sorted(map(run_type, rng.choices(range(9), k=rng.randint(0, 12))))
        for run_type in run_types
    ]
    expected = sorted(value for run in runs for value in run)
    assert repr(list(merge_runs(runs))) == repr(expected)


def test_truncated_archive_raises_error(spark, tmp_path):
    records_df = round_trip_warc(
        spark, tmp_path, [(1, "http://a.example/", generate_text(1, 100), CRAWL_TIME)]
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    # Simulate corruption by truncating the archive.
    archive_path.write_bytes(archive_path.read_bytes()[:-10])
    with pytest.raises(Exception, match="ends in the middle of a record"):
        records_df.collect()


def test_empty_input_returns_empty_index(spark, tmp_path):
    assert build_capture_index(round_trip_warc(spark, tmp_path, [])).collect() == []
