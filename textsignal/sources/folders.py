"""Shared storage utilities: scratch directories, write-once outputs and small JSON documents.

Paths go through the Hadoop FileSystem API, so any path that Spark can read is supported. Atomic
writes go to a hidden staging path and are then renamed. Nothing here overwrites existing data, and
the only directories deleted are those allocated by ``new_scratch_path`` inside a ``scratch_scope``.
"""

import functools
import json
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Hidden metadata files and directories written by Spark and Hadoop.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|\..*\.crc"
)
_SCOPED_PATHS: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Give ``spark.checkpoint.dir``, which every executor can reach. Only local mode can do without it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return root or _local_scratch_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the scratch root."""
    path = posixpath.join(scratch_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    if (scoped_paths := _SCOPED_PATHS.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread allocated inside the block.

    DataFrames are lazy and may read those directories, so write or collect them within the block.
    Scopes can be nested: a directory belongs to the innermost scope active when its path is allocated.
    """
    scoped_paths: list[str] = []
    token = _SCOPED_PATHS.set(scoped_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table. Unlike a cache, it survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_once(rows: DataFrame, path: str) -> None:
    """Atomically write a Parquet table to ``path``, skipping the write if the path already exists."""
    spark = rows.sparkSession
    if not exists(spark, path):
        staging_path = _staging_path(path)
        rows.write.parquet(staging_path)
        rename(spark, staging_path, path)


def read_footer_stats(
    spark: SparkSession, path: str, column: str
) -> tuple[int, int | None, int | None] | None:
    """Read the row count and an integer column's min and max from a Parquet file's footer.

    Null sorts below any number. Returns ``None`` if the footer has no statistics for the column.
    """
    reader_cls = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(
        reader_cls.open(input_file_cls.fromPath(hadoop_path, fs.getConf()))
    ) as reader:
        n_rows = reader.getRecordCount()
        chunks = (
            chunk
            for row_group in reader.getRowGroups()
            for chunk in row_group.getColumns()
        )
        chunk_stats = [
            chunk.getStatistics()
            for chunk in chunks
            if chunk.getPath().toDotString() == column
        ]
    if not chunk_stats or not all(stats.isNumNullsSet() for stats in chunk_stats):
        return None
    bounds = [
        bound
        for stats in chunk_stats
        if stats.hasNonNullValue()
        for bound in (stats.getMin(), stats.getMax())
    ]
    has_nulls = any(stats.getNumNulls() for stats in chunk_stats)
    return n_rows, None if has_nulls else min(bounds), max(bounds, default=None)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any output path exists, so that a job can fail fast before it has side effects."""
    for path in paths:
        if path is not None and exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_hidden_entries(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of directories and non-empty files at or under a path whose names start with ``_`` or ``.``."""

    def glob_status(pattern: str) -> list:
        fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
        return fs.globStatus(hadoop_path) or []

    level_glob = path.rstrip("/")
    hidden_statuses = [
        status
        for status in glob_status(level_glob)
        if status.isFile() and status.getPath().getName()[0] in "_."
    ]
    while len(glob_status(level_glob)):
        hidden_statuses += glob_status(f"{level_glob}/[_.]*")
        level_glob += "/[^_.]*"
    hidden_paths = (
        status.getPath()
        for status in hidden_statuses
        if status.isDirectory() or status.getLen()
    )
    return [
        entry.toUri().toString()
        for entry in hidden_paths
        if not _METADATA_FILE_PATTERN.fullmatch(entry.getName())
    ]


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Fails if ``target`` exists."""
    require_paths_absent(spark, target)
    fs, hadoop_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


def write_json_document(spark: SparkSession, path: str, document: dict) -> None:
    """Atomically write a small JSON file. Fails if ``path`` exists."""
    require_paths_absent(spark, path)
    staging_path = _staging_path(path)
    fs, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, allow_nan=False).encode())
    finally:
        stream.close()
    rename(spark, staging_path, path)


def read_json_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by ``write_json_document``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class JsonDocumentLog:
    """An append-only log of versioned JSON documents in a directory; the highest version is current.

    The directory is listed only once, so a long history does not slow down the stream that appends to it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._last = max(
            (
                int(name.removesuffix(".json"))
                for name in list_visible_names(spark, folder)
            ),
            default=-1,
        )

    def latest(self) -> dict | None:
        """Return the latest document, or ``None`` if the log is empty."""
        self._catch_up()
        return (
            read_json_document(self._spark, self._path(self._last))
            if self._last >= 0
            else None
        )

    def append(self, document: dict) -> None:
        """Write a document as the next version. Fails if another writer has appended since this log last checked."""
        write_json_document(self._spark, self._path(self._last + 1), document)
        self._last += 1

    def _catch_up(self) -> None:
        while exists(self._spark, self._path(self._last + 1)):
            self._last += 1

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


@functools.cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="textsignal-")


def _staging_path(path: str) -> str:
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_pending-{uuid.uuid4().hex}"
    )


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
