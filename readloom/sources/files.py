"""Read folders as DataFrames of file listings, whole-file contents or numbered lines."""

from collections.abc import Iterator
from fnmatch import translate
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
)

from readloom.execution import (
    broadcast_if_small,
    checkpoint,
    create_empty_df,
    get_shuffle_partitions,
    stage,
)
from readloom.paths import exists, resolve_filesystem, qualify_path
from readloom.schemas import TABLE_SCHEMAS

# With the default maxFileAge, a stream skips late-arriving files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "36500d"

_WHOLE_FILE_SCHEMA = "file_name string, content binary, modified_at timestamp"


def file_name(path_column: str, is_uri: bool = False) -> Column:
    """Extract the logical file name from a path. All part files in a ``file=NAME`` folder resolve to NAME."""
    name = regexp_extract(
        path_column, r"/(?:file=(?=[^/]+/[^/]+\z)|(?=[^/]+\z))([^/]+)", 1
    )
    # The name is percent-encoded once to make it a safe file name, and again if it is part of a URI.
    for _ in range(1 + is_uri):
        name = coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
    return name


def _select_file_columns(binary_files: DataFrame) -> DataFrame:
    name = file_name("_metadata.file_path", is_uri=True).alias("file_name")
    return binary_files.select(
        name, "content", col("modificationTime").alias("modified_at")
    )


def _decode_as_text(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_name", "make_valid_utf8(string(content)) AS body", "modified_at"
    )


def _list_folder_entries(
    folders: DataFrame, root_uri: str, recursive: bool
) -> DataFrame:
    """List the entries of each folder in ``file_path``, using the ``store_files`` schema plus ``is_file``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(root_uri)
        paths = (
            f"{root}/{path}"
            for batch in batches
            for path in batch["file_path"].to_pylist()
        )
        selectors = (
            fs.FileSelector(path, allow_not_found=True, recursive=recursive)
            for path in paths
        )
        for entries in batched(
            (
                entry
                for selector in selectors
                for entry in filesystem.get_file_info(selector)
            ),
            10_000,
        ):
            columns = {
                "file_path": [entry.path[len(root) + 1 :] for entry in entries],
                "size_bytes": pa.array([entry.size for entry in entries], pa.int64()),
                "modified_at": pa.array(
                    [entry.mtime for entry in entries], pa.timestamp("us", "UTC")
                ),
                "is_file": [entry.is_file for entry in entries],
            }
            yield pa.record_batch(columns)

    return folders.select("file_path").mapInArrow(
        list_folders, f"{TABLE_SCHEMAS['store_files']}, is_file boolean"
    )


def list_files(spark: SparkSession, root: str, *folders: str) -> DataFrame:
    """Recursively list the files in ``folders`` as ``(file_path, size_bytes, modified_at)``, relative to ``root``.

    Executors list the subfolders (one per run) in parallel. The listing is checkpointed so that all
    consumers see a consistent snapshot.
    """
    uri = qualify_path(spark, root)
    folders_df = spark.createDataFrame(pa.table({"file_path": folders}))
    top_level = checkpoint(_list_folder_entries(folders_df, uri, recursive=False))
    nested = _list_folder_entries(
        top_level.filter("NOT is_file").repartition(
            get_shuffle_partitions(top_level), "file_path"
        ),
        uri,
        recursive=True,
    )
    return checkpoint(top_level.union(nested).filter("is_file").drop("is_file"))


def read_whole_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the matching files in a folder as ``(file_name, content, modified_at)``, including empty files."""
    if not exists(spark, folder):
        return create_empty_df(spark, _WHOLE_FILE_SCHEMA)
    files = _select_file_columns(
        spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    )
    # Spark's scans skip empty files. List them separately, since they still carry information about their runs.
    parent, _, folder_name = qualify_path(spark, folder).rpartition("/")
    entries = _list_folder_entries(
        spark.range(1, numPartitions=1).select(lit(folder_name).alias("file_path")),
        parent,
        False,
    )
    basename = substring_index("file_path", "/", -1)
    empty_files = entries.filter("is_file AND size_bytes = 0").filter(
        basename.rlike(rf"\A(?![._]){translate(pattern)}")
    )
    return files.union(
        checkpoint(empty_files.select(file_name("file_path"), lit(b""), "modified_at"))
    )


def read_text_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the matching UTF-8 files in a folder as ``(file_name, body, modified_at)``."""
    return _decode_as_text(read_whole_files(spark, folder, pattern))


def watch_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_text_files`, but stream files as they arrive. Empty files are skipped."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return _decode_as_text(
        _select_file_columns(
            spark.readStream.load(
                folder, "binaryFile", schema, maxFileAge=UNLIMITED_FILE_AGE
            )
        )
    )


def read_lines(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read a text file, or the matching files under a folder, as ``(file_name, line_no, line)``.

    Files may be gzipped. Uncompressed files are read in parallel splits. To avoid shuffling the lines, each line number
    is computed from its position in the split plus the line counts of preceding splits. The scan is staged first,
    because a second scan may use different split boundaries if executors have been added or removed.
    """
    if not exists(spark, path):
        raise FileNotFoundError(path)
    staged_lines = stage(
        spark.read.text(
            path, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS scan_no",
            "value AS line",
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("uri", "split_start")
    splits = (
        staged_lines.groupBy("uri", "split_start")
        .agg(expr("count(*) AS lines"), expr("max(scan_no) AS last_scan_no"))
        .withColumn("file_name", file_name("uri", is_uri=True))
        .withColumn("last_line_no", F.sum("lines").over(cumulative_window))
    )
    return staged_lines.join(
        broadcast_if_small(splits), ["uri", "split_start"]
    ).selectExpr(
        "file_name", "last_line_no - (last_scan_no - scan_no) AS line_no", "line"
    )
