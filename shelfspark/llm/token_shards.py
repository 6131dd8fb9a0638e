"""Store a tokenized corpus in shards that can be queried without decompression.

A shard folder holds documents in ascending ``doc_id`` order, each followed by an EOS token. Its
manifest records each ``file``'s ``start``: the total token count of all preceding shards. Each
shard is a single file with the following little-endian layout:

=========  =====================================================================================
header     ``TOKWAVE1``, then the document count and the non-null doc id count, 64 bits each
doc ids    64 bits each; documents with a null id come last
bounds     64 bits each: each document's start offset in the shard, then the final end offset
matrix     the token ids, serialized by ``wavelet.WaveletMatrix.to_bytes``
checksum   CRC-32 of all the above
=========  =====================================================================================
"""

import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    lit,
    make_valid_utf8,
)

from shelfspark.llm import batches, files
from shelfspark.llm.columns import utf8_bytes
from shelfspark.llm.encoding import Encoder
from shelfspark.llm.rows import select_with_row_key, scratch_tables
from shelfspark.llm.segments import CHUNK_BYTES
from shelfspark.llm.wavelet import WaveletMatrix
from shelfspark.operators.ordering import (
    as_of_join,
    apply_window_scans,
    range_partition_and_sort,
    sum_preceding_rows,
)
from shelfspark.sources.storage import qualify_path

_MAGIC = b"TOKWAVE1"
_HEADER = struct.Struct("<8sQQ")
_CHECKSUM = struct.Struct("<I")
_SHARD_METADATA_SCHEMA = (
    "part int, number int, file string, n_docs long, n_tokens long, n_bytes long"
)


@dataclass(frozen=True)
class Shard:
    """The doc ids, token offsets and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        non_null_ids = self.doc_ids.drop_null().to_numpy()
        ids_and_bounds = np.concatenate([non_null_ids, self.bounds]).astype("<i8")
        header = _HEADER.pack(_MAGIC, len(self.doc_ids), len(non_null_ids))
        body = header + ids_and_bounds.tobytes() + self.tokens.to_bytes()
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard, raising ``ValueError`` on a bad magic number or checksum."""
        body = memoryview(content)[: -_CHECKSUM.size]
        checksum = content[-_CHECKSUM.size :]
        if not content.startswith(_MAGIC) or checksum != _CHECKSUM.pack(
            zlib.crc32(body)
        ):
            raise ValueError("Not a token shard, or a damaged one")
        _, n_docs, n_ids = _HEADER.unpack_from(body)
        ids_and_bounds = np.frombuffer(body, "<i8", n_ids + n_docs + 1, _HEADER.size)
        doc_ids = pa.array(
            ids_and_bounds[:n_ids].tolist() + [None] * (n_docs - n_ids), pa.int64()
        )
        tokens = WaveletMatrix.from_bytes(body[_HEADER.size + ids_and_bounds.nbytes :])
        return cls(doc_ids, ids_and_bounds[n_ids:], tokens)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    shard_bytes: int = CHUNK_BYTES,
) -> "TokenShards":
    """Tokenize every row into a new folder, with about ``shard_bytes`` of text per shard.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Null or empty text yields only the EOS
    token, and a very long document gets its own shard. Duplicate rows are preserved. Rows with the
    same id are ordered by text hash, and null ids sort last. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(
        Encoder(Path(tokenizer_path).read_text("utf-8"))
    )
    sort_keys = [asc_nulls_last("doc_id"), "version"]
    texts = select_with_row_key(docs, utf8_bytes(make_valid_utf8("text")).alias("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(
        _write_shards, qualify_path(spark, folder), encoder, eos_id, shard_bytes
    )
    with scratch_tables() as materialize:
        metadata = materialize(
            batches.map_batches(sorted_texts, write, _SHARD_METADATA_SCHEMA)
        )
        partitioned = range_partition_and_sort(metadata, "part", "number")
        with_offsets = apply_window_scans(
            partitioned, [], start=sum_preceding_rows("n_tokens")
        )
        manifest = with_offsets.select("file", "start", "n_docs", "n_tokens", "n_bytes")
        files.write_manifest(manifest, folder)
    return TokenShards(spark, folder)


def _write_shards(
    folder: str,
    encoder: Broadcast,
    eos_id: int,
    shard_bytes: int,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[batches.Columns]:
    for shard_index, chunk in enumerate(batches.iter_text_chunks(rows, shard_bytes)):
        token_ids, bounds = encoder.value.encode(chunk["text"])
        tokens = WaveletMatrix.of(np.insert(token_ids, bounds[1:], eos_id))
        content = Shard(
            chunk["doc_id"], bounds + np.arange(len(bounds)), tokens
        ).to_bytes()
        yield {
            "part": [TaskContext.get().partitionId()],
            "number": [shard_index],
            "file": [files.write_new_file(folder, ".tokens", content)],
            "n_docs": [chunk.num_rows],
            "n_tokens": [len(tokens)],
            "n_bytes": [len(content)],
        }


@dataclass(frozen=True)
class TokenShards:
    """Reader for a shard folder. A ``position`` is a zero-based token offset into the corpus."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_shard(shard: Shard, start: int) -> Iterator[batches.Columns]:
            ids = shard.tokens.decode().astype("<u4", copy=False)
            yield {
                "doc_id": shard.doc_ids,
                "start": start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": batches.unpack_binary(
                    ids.view(np.uint8), ids.itemsize * shard.bounds
                ),
            }

        return self._ask_each(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` of each ``token_id`` in each document that contains it."""

        def count_tokens(shard: Shard, start: int) -> Iterator[batches.Columns]:
            for token_id in token_ids:
                counts = shard.tokens.count(
                    token_id, shard.bounds[:-1], shard.bounds[1:]
                )
                doc_indices = np.flatnonzero(counts)
                yield {
                    "token_id": np.full(len(doc_indices), token_id),
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "n_occurrences": counts[doc_indices],
                }

        return self._ask_each(
            count_tokens, "token_id long, doc_id long, n_occurrences long"
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every ``position`` of each token, its ``doc_id`` and in-document ``offset``."""

        def find_tokens(shard: Shard, start: int) -> Iterator[batches.Columns]:
            for token_id in token_ids:
                positions = shard.tokens.occurrences(token_id)
                doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
                yield {
                    "token_id": np.full(len(doc_indices), token_id),
                    "position": start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.bounds[doc_indices],
                }

        return self._ask_each(
            find_tokens, "token_id long, position long, doc_id long, offset long"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, skipping those out of range."""
        uri = qualify_path(self.spark, self.folder)
        position = col("position").cast("long")

        def read_tokens(rows: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
            for file, start, targets in batches.iter_rows(rows, at_once=1):
                tokens = Shard.from_bytes(files.read_file(uri, file)).tokens
                yield {
                    "position": targets,
                    "token_id": tokens.access(np.array(targets) - start),
                }

        requested = positions.select(position.alias("position"), lit(0).alias("corpus"))
        shards = files.read_manifest(self.spark, self.folder).withColumn(
            "corpus", lit(0)
        )
        with_shards = as_of_join(
            requested.filter(position >= 0).distinct(),
            shards,
            ["corpus"],
            row_order=("position", "position"),
            event_order=("start", "start"),
        ).select("position", "event.file", "event.start", "event.n_tokens")
        in_range = with_shards.filter(position < col("start") + col("n_tokens"))
        per_shard = in_range.groupBy("file", "start").agg(collect_list("position"))
        return batches.map_batches(
            per_shard, read_tokens, "position long, token_id long"
        )

    def _ask_each(
        self, query_fn: Callable[[Shard, int], Iterator[batches.Columns]], schema: str
    ) -> DataFrame:
        uri = qualify_path(self.spark, self.folder)

        def query_shards(rows: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
            for file, start in batches.iter_rows(rows):
                yield from query_fn(Shard.from_bytes(files.read_file(uri, file)), start)

        shards = files.read_manifest(self.spark, self.folder).select("file", "start")
        return batches.map_batches(shards, query_shards, schema)
