"""Writing and listing files from Spark tasks.

Bodies are written with ``pyarrow.fs``, so a landing folder may be a local
path (on a shared mount) or any URI pyarrow supports, such as HDFS or S3.
Writes are idempotent: a retried task rewrites the same path.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.memory import release_memory
from ..session import materialize

# The most files that one task reads, and how much of them it hands to Spark at a time.
FILES_PER_TASK = 500
BYTES_AT_ONCE = 8 << 20


def filesystem(uri: str):
    """The pyarrow filesystem and in-filesystem path of ``uri``."""
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem(), path
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def safe_name(name: str) -> str:
    """A file name usable as one path segment.

    File sources skip names that start with ``_`` or ``.``, so a first such
    character is written as its percent code; :func:`original_name` restores it.
    """
    name = name.replace("/", "_").replace("\\", "_") or "_"
    return name if name[0] not in "_." else f"%{ord(name[0]):02X}{name[1:]}"


def plain_path(path: Column) -> Column:
    """A path as it is written in the file system; Spark reports it with percent codes."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def original_name(path: Column) -> Column:
    """The file name at the end of a path that :func:`safe_name` made."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(F.regexp_replace(name, "^%5F", "_"), r"^%2E", ".")


def write_bodies(files: DataFrame, folder: str, manifest: str | None = None) -> DataFrame:
    """Write each ``(file_id, file_name, body)`` row to ``<folder>/<file_id>/<file_name>``.

    Returns the manifest ``file_id, file_name, path, size_bytes`` after the
    files are written; it is stored at ``manifest`` (by default next to the
    folder, in ``<folder>_manifest``). Repeated names are kept apart by their
    ``file_id``.
    """
    spark = files.sparkSession
    folder = folder.rstrip("/")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_, base = filesystem(folder)
        for batch in batches:
            ids, names, bodies = batch.columns
            places = [f"{fid}/{safe_name(name)}" for fid, name in zip(ids.to_pylist(), names.to_pylist(), strict=True)]
            for place, body in zip(places, bodies, strict=True):
                fs_.create_dir(f"{base}/{place.partition('/')[0]}", recursive=True)
                with fs_.open_output_stream(f"{base}/{place}") as out:
                    out.write(body.as_buffer())
            paths = pa.array([f"{folder}/{place}" for place in places], pa.string())
            sizes = pa.compute.binary_length(bodies).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, names, paths, sizes], ["file_id", "file_name", "path", "size_bytes"])
        release_memory()

    written = files.select("file_id", "file_name", "body").mapInArrow(
        write, "file_id long, file_name string, path string, size_bytes long"
    )
    manifest_path = manifest or f"{folder}_manifest"
    written.write.mode("errorifexists").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_bodies(manifest: DataFrame) -> DataFrame:
    """The files that a manifest lists, read inside tasks: ``file_id, file_name, body``.

    The listed files are spread over the tasks first, since a manifest is far smaller than
    its files.
    """
    listed = _spread(manifest.select("file_id", "file_name", "path"))
    return listed.mapInArrow(_read_listed, "file_id long, file_name string, path string, body binary").drop("path")


def _spread(listed: DataFrame) -> DataFrame:
    """A list of files dealt out to as many tasks as their number asks for.

    The number of tasks is given: Spark sizes them by the rows that it shuffles, and would
    put a list of many large files into one.
    """
    tasks = max(listed.sparkSession.sparkContext.defaultParallelism, -(-listed.count() // FILES_PER_TASK))
    return listed.repartition(tasks, "path")


def _read_listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The listed files with their bodies, about ``BYTES_AT_ONCE`` at a time."""
    for batch in batches:
        bodies, size, start = [], 0, 0
        for i, path in enumerate(batch.column("path").to_pylist()):
            fs_, place = filesystem(path)
            with fs_.open_input_stream(place) as file:
                bodies.append(file.read())
            size += len(bodies[-1])
            if size >= BYTES_AT_ONCE or i == batch.num_rows - 1:
                part = batch.slice(start, len(bodies))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(bodies, pa.binary())], [*part.schema.names, "body"])
                bodies, size, start = [], 0, i + 1
    release_memory()


def _spark_path(folder: str, path: str) -> str:
    """A path in the file system of ``folder``, as Spark's file sources write it."""
    scheme = "file:"
    if not folder.startswith("file:") and "://" in folder:
        kind, rest = folder.split("://", 1)
        scheme = f"{kind}://{rest.split('/', 1)[0]}"
    return scheme + (path if path.startswith("/") else "/" + path)


def zero_length_files(folder: str) -> list[str]:
    """Paths (as Spark's file sources write them) of the empty files under ``folder``.

    A file scan makes no split for an empty file, so such files never appear
    as rows; they are found from the folder's listing instead. Hidden names
    (starting with ``_`` or ``.``) are skipped, as Spark skips them.
    """
    from pyarrow import fs as pafs

    filesys, base = filesystem(folder)
    out = []
    for info in filesys.get_file_info(pafs.FileSelector(base, recursive=True)):
        if info.type != pafs.FileType.File or info.size != 0:
            continue
        rel = info.path[len(base) :].lstrip("/")
        if any(part.startswith(("_", ".")) for part in rel.split("/")):
            continue
        out.append(_spark_path(folder, info.path))
    return sorted(out)


def empty_files_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows in the binaryFile layout for the given empty files."""
    return spark.createDataFrame([(p, None, 0, bytearray()) for p in paths], BINARY_FILE_SCHEMA)


def list_files(spark: SparkSession, folder: str, key=None) -> DataFrame:
    """The files under ``folder``: ``file_id, file_name, path, body``.

    ``key`` maps the path column to a long file id; by default the id is a
    hash of the path. Like every Spark file source, names starting with ``_``
    or ``.`` are treated as hidden and skipped. Empty files are included.
    """
    raw = _spread(list_paths(spark, folder)).mapInArrow(_read_listed, "path string, body binary")
    path = F.col("path")
    file_id = key(path) if key is not None else F.xxhash64(path)
    return raw.select(file_id.alias("file_id"), original_name(path).alias("file_name"), "path", "body")


def list_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The ``path`` of every file under ``folder``, without reading any; see :func:`list_files`.

    One task lists the folder itself, and many list the folders in it.
    """

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in (row for batch in batches for row in range(batch.num_rows)):
            yield from _path_batches(_visible(folder, recursive=False))

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _path_batches(file for batch in batches for path in batch.column(0).to_pylist() for file in _visible(path, recursive=True))

    top = materialize(spark.range(0, 1, 1, 1).mapInArrow(entries, "path string"), "folder-entries")
    return materialize(_spread(top).mapInArrow(files, "path string"), "folder-files")


def _visible(path: str, recursive: bool) -> Iterator[str]:
    """What lies in a folder without hidden names: its entries, or all files at any depth. A file is itself."""
    from pyarrow import fs as pafs

    filesys, base = filesystem(path)
    if filesys.get_file_info(base).type == pafs.FileType.File:
        yield path
        return
    for info in filesys.get_file_info(pafs.FileSelector(base, recursive=recursive)):
        inner = info.path[len(base) :].lstrip("/")
        if not any(part.startswith(("_", ".")) for part in inner.split("/")) and not (recursive and info.type == pafs.FileType.Directory):
            yield _spark_path(path, info.path)


def _path_batches(paths: Iterator[str]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(paths, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.string())], ["path"])


# The schema of Spark's binaryFile source, needed to read it as a stream.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
