"""Read and write binary files on executors, tracked by a manifest that Spark commits.

Each task attempt writes to unique file names, and the manifest lists only files from the successful
attempt. Readers rely on the manifest, so an executor failure cannot lose or duplicate data.

Executors open files through Arrow, so the directory must be a URI from ``storage.qualify_path``.
"""

import posixpath
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm.batches import get_shuffle_partitions


def write_new_file(directory: str, suffix: str, content: bytes) -> str:
    """Write the content to a uniquely named file and return the file name."""
    name = f"{uuid.uuid4().hex}{suffix}"
    file_system, path = fs.FileSystem.from_uri(directory)
    file_system.create_dir(path)
    with file_system.open_output_stream(
        posixpath.join(path, name), compression=None
    ) as file:
        file.write(content)
    return name


def read_file(
    directory: str, name: str, offset: int = 0, length: int | None = None
) -> bytes:
    """Read a byte range from a file, or the whole file by default."""
    file_system, path = fs.FileSystem.from_uri(directory)
    with file_system.open_input_file(posixpath.join(path, name)) as file:
        return file.read_at(file.size() - offset if length is None else length, offset)


def write_manifest(manifest: DataFrame, directory: str) -> None:
    """Commit the directory by writing its manifest. Fails if a manifest already exists."""
    manifest.write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per ``file``, repartitioned so that the files are read in parallel."""
    manifest = spark.read.parquet(f"{directory}/manifest")
    return manifest.repartition(get_shuffle_partitions(manifest), "file")
