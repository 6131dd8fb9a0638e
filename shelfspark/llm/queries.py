"""Queries that run each corpus operator on a data directory and return one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from shelfspark.llm import decontamination, mixing, personal_data, quality, warc
from shelfspark.llm.capture_index import build_capture_index
from shelfspark.llm.columns import covered_length, merge_spans
from shelfspark.llm.minhash import SimilarityConfig
from shelfspark.llm.near_duplicates import find_near_duplicates
from shelfspark.llm.paragraphs import compute_paragraph_removals
from shelfspark.llm.repeats import compute_repeat_removals
from shelfspark.llm.segments import resolve_tokenizer_path
from shelfspark.llm.token_counts import bpe_to_unigram, count_tokens
from shelfspark.llm.token_shards import write_token_shards
from shelfspark.sources.storage import new_work_dir
from shelfspark.sources.tables import table_path

TRAINING_MIX = mixing.MixConfig(
    mixing.cyclic_weights([3, 1, 2]), volume=1.5, max_epochs=2
)
PIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
# The pages table has no timestamps, so all pages are archived with the same crawl time.
CRAWLED_AT = "2024-01-31 00:00:00"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def _array_length(values: Column | str) -> Column:
    return size(values).cast("long")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    allocated = mixing.allocate_copies(
        read_table(spark, data_dir, "documents"), TRAINING_MIX
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the always-reported kinds."""
    kinds = [
        recognizer.kind for recognizer in personal_data.RECOGNIZERS if recognizer.always
    ]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(
            "findings", lambda finding: finding["kind"].isin(*selected_kinds)
        )

    def format_findings(findings: Column | str) -> Column:
        labels = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(labels, ",")

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(_array_length(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        sha2(format_findings(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination and the items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_length("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document- and host-level filter results."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and index them by URL and timestamp."""
    archive_dir = new_work_dir(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, lit(CRAWLED_AT)
    )
    return build_capture_index(
        warc.read_records(spark, archive_dir, with_payloads=False)
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    model = bpe_to_unigram(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document duplicates from earlier documents, and hash the remainder."""
    return compute_repeat_removals(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        _array_length("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in earlier documents."""
    paragraph_removals = F.filter(
        "removals", lambda removal: removal["kind"] == "paragraph"
    )
    return compute_paragraph_removals(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        covered_length(merge_spans("removals")).alias("n_removed_bytes"),
        _array_length(paragraph_removals).alias("n_removed_paragraphs"),
        sort_array(array_distinct("removals.first_doc_id")).alias("first_doc_ids"),
        "text",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by four-word shingles and flag the document kept from each group."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(width=4, percent=80)).select(
        "doc_id",
        "n_shingles",
        "component_id",
        col("doc_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def token_id_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token id shards and read them back."""
    return tokenize_to_shards(
        read_table(spark, data_dir, "documents"), new_work_dir(spark, "tokens")
    )


def tokenize_to_shards(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token shards to a new directory and read back each document's offset and checksum."""
    shards = write_token_shards(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)
