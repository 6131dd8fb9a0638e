"""Exact and near-duplicate paragraph removal across documents, using MinHash banding.

Each paragraph's MinHash signature is split into bands, whose count and length are tuned for a
target recall. Paragraphs collide when a whole band matches. Collisions are found by sorting on the
band key and linking each paragraph to its neighbour instead of generating all pairs.
``similar_sets`` then verifies the exact Jaccard index and clusters them, and each component is
retained only in the first document that contains it. ``passages`` also detects copies embedded in
other paragraphs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from shelfspark.llm import batches
from shelfspark.llm.columns import bind, merge_spans, utf8_bytes, remove_byte_spans
from shelfspark.llm.minhash import CHUNK_BYTES, ShingleSets, SimilarityConfig
from shelfspark.llm.neighbours import link_neighbours
from shelfspark.llm.passages import find_shared_excerpts
from shelfspark.llm.rows import (
    ROW_KEY,
    join_findings,
    select_with_row_key,
    scratch_tables,
    seniority,
    split_by_key_bitmap,
    row_struct,
)
from shelfspark.llm.similar_sets import BLOCK_BYTES, cluster_similar_sets
from shelfspark.operators.joins import lookup
from shelfspark.sources.storage import checkpoint, limit_partitions

MIN_WORDS = 20
PASSAGE_WORDS = 50
RECALL = 0.99
MAX_HASHES = 96

_SKETCHES_SCHEMA = (
    "doc_id long, version long, start long, end long, digest binary, keys array<long>"
)
_REMOVALS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, first_doc_id: bigint>>"
)

# A span of whole lines: (start byte offset, end byte offset, words).
_TextSpan = tuple[int, int, list[bytes]]


@dataclass(frozen=True)
class Bands:
    """LSH banding parameters: ``count`` bands of ``length`` MinHash values each."""

    count: int
    length: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Bands":
        """Return the longest bands that achieve ``recall`` at ``threshold``.

        Longer bands produce fewer false positive collisions.
        """
        for length in range(max_hashes, 0, -1):
            count = math.ceil(
                math.log1p(-recall) / math.log1p(-min(threshold**length, recall))
            )
            if count * length <= max_hashes:
                return cls(count, length)
        raise ValueError(
            f"{max_hashes} hashes can't give a recall of {recall} at {threshold}"
        )

    def recall(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard index collide."""
        return 1 - (1 - jaccard**self.length) ** self.count

    def keys(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return the band hashes, with one row per set and one column per band."""
        signatures = shingle_sets.min_hashes(self.count * self.length).reshape(
            -1, self.length, self.count
        )
        keys = np.arange(self.count, dtype=np.uint64)
        for row in range(self.length):
            keys = batches.mixed(keys + signatures[:, row])
        return keys.view(np.int64)


def find_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    min_words: int = MIN_WORDS,
    passage_words: int | None = PASSAGE_WORDS,
    recall: float = RECALL,
    max_hashes: int = MAX_HASHES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the sorted, possibly overlapping ``removals`` for each distinct row that has any.

    A removal has ``start`` and ``end`` byte offsets, the ``first_doc_id`` of the document that
    retains the matching text, and a ``kind`` of "paragraph" or "excerpt". Excerpts are removed from
    every repeated run of ``passage_words`` words; pass None to disable this. Text repeated only
    within one document is retained.

    A paragraph has at least ``min_words`` words and includes its trailing line feed. It is either a
    single line or a run of shorter lines up to a blank line, as in wrapped text. Runs that are
    still too short are merged across blank lines, as in a spaced list. Shorter standalone text
    between paragraphs, such as a heading or greeting, is not a paragraph even if it is repeated.
    """
    bands = Bands.tuned(similarity.percent / 100, recall, max_hashes)
    texts = select_with_row_key(docs, utf8_bytes("text").alias("text"))
    with scratch_tables() as materialize:
        removal_dfs = []
        if passage_words:
            removal_dfs.append(
                _build_removals(
                    find_shared_excerpts(texts, passage_words, materialize), "excerpt"
                )
            )

        sketch_fn = partial(_compute_sketches, similarity, max(min_words, 1), bands)
        raw_sketches = batches.map_batches(texts, sketch_fn, _SKETCHES_SCHEMA)
        sketches = materialize(
            raw_sketches.withColumn("node", monotonically_increasing_id())
        )
        n_paragraphs = sketches.count()

        def materialize_with_partition_limit(rows: DataFrame) -> DataFrame:
            return materialize(limit_partitions(rows, n_paragraphs))

        def generate_candidates(distinct_sketches: DataFrame) -> DataFrame:
            entries = distinct_sketches.select(explode("keys").alias("key"), "node")
            return link_neighbours(entries, _find_collision_pairs, 1, materialize)

        def attach_text(nodes: DataFrame) -> DataFrame:
            spans = collect_list(struct("node", "cluster", "start", "end")).alias(
                "spans"
            )
            spans_by_row = materialize_with_partition_limit(
                nodes.join(sketches, "node").groupBy(*ROW_KEY).agg(spans)
            )
            texts_with_spans = lookup(
                split_by_key_bitmap(texts, spans_by_row)[0],
                spans_by_row,
                ROW_KEY,
                "inner",
                match_nulls=True,
            )
            return texts_with_spans.select(inline(transform("spans", _with_span_text)))

        cluster_labels = cluster_similar_sets(
            sketches,
            generate_candidates,
            attach_text,
            similarity,
            block_bytes,
            materialize,
        )
        paragraph_spans = sketches.select(*ROW_KEY, "start", "end", "digest")
        members = materialize_with_partition_limit(
            lookup(paragraph_spans, cluster_labels, ["digest"], "inner")
        )
        removal_dfs.append(_build_removals(members, "paragraph"))
        removals_by_row = reduce(DataFrame.unionByName, removal_dfs).groupBy(*ROW_KEY)
        return checkpoint(
            removals_by_row.agg(sort_array(collect_set("removal")).alias("removals"))
        )


def compute_paragraph_removals(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``removals`` and remaining ``text``.

    Removals come from ``find_repeated_paragraphs``. Null and empty texts are unchanged. Rows that
    share an id are not deduplicated against each other, and null ids sort last. Other columns are
    ignored, and empty input yields empty output.
    """
    rows = join_findings(
        select_with_row_key(docs, "text"), find_repeated_paragraphs(docs, **options)
    )
    removals = coalesce("removals", array().cast(_REMOVALS_TYPE))
    return rows.select(
        "doc_id", removals.alias("removals"), _apply_removals("text").alias("text")
    )


def remove_repeated_paragraphs(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``text`` as in ``compute_paragraph_removals``, preserving all other columns."""
    rows = join_findings(
        select_with_row_key(docs, row_struct()),
        find_repeated_paragraphs(docs, **options),
    )
    row = col("row").withField("text", _apply_removals("row.text"))
    return rows.select(row.alias("row")).select("row.*")


def _with_span_text(span: Column) -> Column:
    start = span["start"].cast("int")
    end = span["end"].cast("int")
    return span.withField("text", col("text").substr(start + 1, end - start))


def _apply_removals(text_col: str) -> Column:
    remaining_text = bind(
        merge_spans("removals"),
        lambda spans: remove_byte_spans(utf8_bytes(text_col), spans),
    ).cast("string")
    return when(col("removals").isNull(), col(text_col)).otherwise(remaining_text)


def _compute_sketches(
    similarity: SimilarityConfig,
    min_words: int,
    bands: Bands,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[batches.Columns]:
    for chunk in batches.iter_text_chunks(rows, CHUNK_BYTES):
        if paragraphs := list(_iter_paragraphs(chunk["text"].to_pylist(), min_words)):
            row_idx, starts, ends, words = map(list, zip(*paragraphs))
            shingle_sets = ShingleSets.of_words(words, similarity.width)
            key_bounds = bands.count * np.arange(len(paragraphs) + 1)
            yield {
                "doc_id": chunk["doc_id"].take(row_idx),
                "version": chunk["version"].take(row_idx),
                "start": starts,
                "end": ends,
                "digest": shingle_sets.digests(),
                "keys": batches.to_list_array(
                    bands.keys(shingle_sets).ravel(), key_bounds
                ),
            }


def _iter_paragraphs(texts: list[bytes], min_words: int) -> Iterator[tuple]:
    for row_idx, text in enumerate(texts):
        # The first merge stops at blank lines and drops them, so the second merges across them.
        for start, end, words in _merge_short_spans(
            _merge_short_spans(_iter_lines(text), min_words), min_words
        ):
            if len(words) >= min_words:
                yield row_idx, start, end, words


def _iter_lines(text: bytes) -> Iterator[_TextSpan]:
    end = 0
    for line in text.lower().split(b"\n"):
        start = end
        end = min(end + len(line) + 1, len(text))
        yield start, end, line.split()


def _merge_short_spans(
    spans: Iterable[_TextSpan], min_words: int
) -> Iterator[_TextSpan]:
    """Merge consecutive spans of fewer than ``min_words`` words, and drop spans with no words."""
    for is_short, group in groupby(spans, lambda span: 0 < len(span[2]) < min_words):
        if is_short:
            starts, ends, word_lists = zip(*group)
            yield starts[0], ends[-1], [word for words in word_lists for word in words]
        else:
            yield from (span for span in group if span[2])


def _find_collision_pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    collision_idx = np.flatnonzero(~batches.flag_run_starts(rows["key"].to_numpy()))
    return collision_idx - 1, collision_idx


def _build_removals(members: DataFrame, kind: str) -> DataFrame:
    first_docs = members.groupBy("label").agg(F.min(seniority()).alias("first_doc_id"))
    duplicates = lookup(members, first_docs, ["label"]).filter(
        seniority() > col("first_doc_id")
    )
    removal = struct("start", "end", lit(kind).alias("kind"), "first_doc_id")
    return duplicates.select(*ROW_KEY, removal.alias("removal"))
