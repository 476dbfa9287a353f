"""Stages: storage locations that hold source files for ingestion."""

from __future__ import annotations

import codecs
import gzip
import logging
import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from copy import copy
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    element_at,
    encode,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    unix_micros,
    url_decode,
    when,
)

from quayside.functions.evaluation import byte_substring
from quayside.functions.text import is_full_match
from quayside.functions.times import epoch_micros, from_epoch_micros
from quayside.locations import Folder, load_paths
from quayside.operators.frames import union_by_name
from quayside.operators.joins import lookup_join
from quayside.session import get_setting_bytes, changed_settings, get_target_parallelism
from quayside.sizes import (
    count_full_splits,
    with_size_statistics,
    packed,
    repartition_if_small,
)
from quayside.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

#: Maximum number of files per scan. Bounds the per-file metadata that a load retains and broadcasts.
FILES_PER_BATCH = 100_000

# By default, a file stream ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# (pattern, replacement) pairs that escape a file name so Spark lists the file and reads it as is. They cover the
# escape character, colons, hidden-file prefixes, and the dot of a compression or in-progress suffix.
_NAME_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    (r"(?<![^/])_", "%5F"),
    (
        r"(?<![^/])\.|\.(?=(?:G[zZ]|gZ|(?i:bz2|deflate|gzip|lz4|snappy|zstd?|_copying_))(?![^/]))",
        "%2E",
    ),
)

_HIDDEN_PATH = re.compile(r"(?<![^/])[_.]")
_HIDDEN_FILE = re.compile(r"(?<![^/])[_.][^/]*\Z")
_IN_PROGRESS_PATH = re.compile(r"(?<![^/])(?:_temporary/|\.upload-)|\._COPYING_\Z")
_PLAIN_TEXT_FILE = re.compile(r"(?:\.(?i:[cpt]sv|txt|log|jsonl?)|(?<![^/])[^./]+)\Z")
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Stage:
    """A staging location for the files under a URL.

    Supports any scheme with a Hadoop connector (``file``, ``hdfs``, ``viewfs``, ``s3a``, ``abfss``, ``gs``).
    ``options`` are Hadoop settings scoped to this stage. Every result includes ``file_path``, relative to the
    stage, and ``modified_at``. ``.gz`` files are decompressed, and empty files produce no rows.

    ``pattern`` is a regular expression matched against the full ``file_path``; non-matching files are never opened.
    Names starting with ``_`` or ``.`` are read if a pattern selects them. Without a pattern, they are treated as
    marker files and skipped with a warning. Files that a Hadoop tool is still writing are never read.

    ``upload_times`` (``file_path``, ``modified_at``) overrides the modification times reported by the file system.
    Use it when delivery order matters and the files were copied to a store that assigns its own timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        upload_times: DataFrame | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._options = dict(options or {})
        self._folder = Folder(spark, url, options)
        self._upload_times = upload_times

    @property
    def url(self) -> str:
        """The fully qualified URL of the stage."""
        return self._folder.url

    @property
    def name(self) -> str:
        """The identifier that distinguishes stages with the same file paths in a table's load history."""
        return self.url

    def mounted(self) -> Stage:
        """Return a view of this stage on a dedicated ``viewfs`` mount, for reading only."""
        url, mount_options = _build_viewfs_mount({"stage": self._folder.uri()})
        view = copy(self)
        view._options = self._options | mount_options
        view._folder = Folder(self.spark, f"{url}/stage", view._options)
        return view

    def put(self, files: DataFrame) -> Stage:
        """Write rows of ``file_path``, ``modified_at`` and ``file_text`` as files, from the executors."""
        modified_micros = epoch_micros(col("modified_at"))
        uploads_df = files.select(
            "file_path", modified_micros, col("file_text").cast("binary")
        )
        counts_df = repartition_if_small(uploads_df, "file_path").mapInArrow(
            partial(_upload, self.url), "files bigint"
        )
        counts_df.write.format("noop").mode("append").save()
        return self

    def files(self, pattern: str | None = None) -> DataFrame:
        """List files and their stored ``size`` without opening them, excluding empty files and marker files."""
        files_df = self._described(
            self._read([self.url], "binaryFile", {}), self.url
        ).coalesce(get_target_parallelism(self.spark))
        return self._with_upload_times(
            _filter_by_path(files_df, pattern).select(
                "file_path", "modified_at", "size"
            )
        )

    def pending(
        self,
        pattern: str | None = None,
        skip: DataFrame | None = None,
        sub_path: str = "",
    ) -> Iterator[list[str]]:
        """Yield the stored paths of files not listed in ``skip``, in one or more batches of bounded size.

        Only paths starting with ``sub_path`` are included, and only their folders are listed, once.
        """
        paths = self._stored_paths(sub_path, with_hidden=pattern is not None)
        for start in range(0, max(len(paths), 1), FILES_PER_BATCH):
            stored_paths = paths[start : start + FILES_PER_BATCH]
            file_paths = list(map(self._delivered_path, stored_paths))
            columns = {
                "stored": pa.array(stored_paths, pa.string()),
                "file_path": pa.array(file_paths, pa.string()),
            }
            pending_df = _filter_by_path(
                self.spark.createDataFrame(pa.table(columns)), pattern
            )
            if skip is not None and stored_paths:
                skip_in_range_df = skip.where(
                    col("file_path").between(min(file_paths), max(file_paths))
                )
                pending_df = pending_df.join(skip_in_range_df, "file_path", "left_anti")
            batch = [row["stored"] for row in pending_df.collect()]
            if batch or not start:
                yield batch

    def line_batches(
        self,
        pattern: str | None = None,
        skip: DataFrame | None = None,
        sub_path: str = "",
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame with one row per ``line`` for each batch of :meth:`pending` files.

        Large files are split across tasks. Sort by ``split_start``, then ``row``, to restore a file's line order.
        """
        for paths in self.pending(pattern, skip, sub_path):
            yield self._scan(paths, _line_columns(), by_line=True)

    def text_batches(
        self,
        pattern: str | None = None,
        skip: DataFrame | None = None,
        sub_path: str = "",
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame for each batch of :meth:`pending` files, with each file's full ``text`` in one row."""
        for paths in self.pending(pattern, skip, sub_path):
            yield self._scan(paths, [col("value").alias("text")], by_line=False).drop(
                "row"
            )

    def lines(self, pattern: str | None = None) -> DataFrame:
        """Return the union of all :meth:`line_batches`."""
        return union_by_name(self.line_batches(pattern))

    def texts(self, pattern: str | None = None) -> DataFrame:
        """Return the union of all :meth:`text_batches`."""
        return union_by_name(self.text_batches(pattern))

    def arriving_lines(
        self, pattern: str | None = None, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream the lines of new files, excluding hidden paths. A file never spans multiple micro-batches.

        Use :func:`normalize_batch_lines` to convert a micro-batch to the schema of :meth:`lines`.
        """
        reader = self.spark.readStream.format("text").options(
            recursiveFileLookup=True, lineSep="\n", **self._options
        )
        limited_reader = reader.options(
            maxFilesPerTrigger=min(files_per_batch, FILES_PER_BATCH),
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        stream_df = _filter_by_path(
            self._described(limited_reader.load(self.url), self.url), pattern
        )
        return stream_df.select("file_path", "modified_at", *_line_columns())

    def _delivered_path(self, stored_path: str) -> str:
        return stored_path

    def _file_path(self, stored_path: Column) -> Column:
        return stored_path

    def _stored_paths(self, sub_path: str, with_hidden: bool) -> list[str]:
        entries = [""]
        for folder in sub_path.split("/")[:-1]:
            children = (
                path for entry in entries for path in self._folder.entries(entry)
            )
            entries = [
                path
                for path in children
                if self._delivered_path(posixpath.basename(path)) == folder
            ]
        if posixpath.basename(sub_path):
            children = (
                path for entry in entries for path in self._folder.entries(entry)
            )
            entries = [
                path
                for path in children
                if self._delivered_path(path).startswith(sub_path)
            ]
        listed_paths = (
            path for entry in entries for path in self._folder.files_under(entry)
        )
        paths = sorted(
            path for path in listed_paths if not _IN_PROGRESS_PATH.search(path)
        )
        if not with_hidden and (markers := list(filter(_HIDDEN_PATH.search, paths))):
            logger.warning(
                "%d marker files of %s are left out, such as %s",
                len(markers),
                self.url,
                markers[0],
            )
        return [path for path in paths if with_hidden or not _HIDDEN_PATH.search(path)]

    def _read(
        self, urls: Sequence[str], file_format: str, options: Mapping[str, str]
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, **self._options, **options
        )
        with limit_listing_parallelism(self.spark):
            return load_paths(
                reader, [_GLOB_CHARACTER.sub(r"\\\g<0>", url) for url in urls]
            )

    def _described(
        self, stored: DataFrame, root: str, alias_mark: str = ""
    ) -> DataFrame:
        path = byte_substring(
            _decode_uri(col("_metadata.file_path")), len(f"{root}/".encode()) + 1
        )
        if alias_mark:
            path = regexp_replace(path, rf"(?<![^/]){alias_mark}(?=[^/]*\z)", "")
        return stored.select(
            "*",
            self._file_path(path).alias("file_path"),
            from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
                "modified_at"
            ),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("split_start"),
        )

    def _scan(
        self, paths: list[str], content_columns: Sequence[Column], by_line: bool
    ) -> DataFrame:
        options = {"lineSep": "\n"} if by_line else {"wholetext": "true"}
        small_df, remaining_urls = self._small_plain_files(
            [path for path in paths if not _HIDDEN_FILE.search(path)]
        )
        small_df = (
            _split_lines(small_df)
            if by_line
            else small_df.withColumn("value", col("content").cast("string"))
        )
        text_df = self._described(self._read(remaining_urls, "text", options), self.url)
        if hidden_paths := list(filter(_HIDDEN_FILE.search, paths)):
            # Spark skips hidden files even when given their explicit paths, so mount each under a non-hidden alias.
            aliases = {
                _HIDDEN_FILE.sub(r"~\g<0>", path): self._folder.uri(path)
                for path in hidden_paths
            }
            root, mount_options = _build_viewfs_mount(aliases)
            hidden_df = self._read(
                [f"{root}/{alias}" for alias in aliases],
                "text",
                {**options, **mount_options},
            )
            text_df = text_df.union(self._described(hidden_df, root, alias_mark="~"))
        # Use separate scans so large files are split across all cores while tiny files share a few tasks.
        is_tiny = col("size") < get_setting_bytes(
            self.spark, "spark.sql.files.openCostInBytes"
        )
        scans = (text_df.where(~is_tiny), text_df.where(is_tiny), small_df)
        large_df, *tiny_dfs = (
            df.select("file_path", "modified_at", *content_columns) for df in scans
        )
        return self._with_upload_times(
            union_by_name([large_df, *map(packed, tiny_dfs)]).withColumn(
                "row", _read_order_id()
            )
        )

    def _small_plain_files(self, paths: list[str]) -> tuple[DataFrame, list[str]]:
        """Return the binary ``content`` of small uncompressed files, and the URLs of the remaining files.

        For these small files, initializing a text reader takes longer than reading the bytes.
        """
        plain_text_urls, remaining_urls = [], []
        for path in paths:
            (
                plain_text_urls if _PLAIN_TEXT_FILE.search(path) else remaining_urls
            ).append(f"{self.url}/{path}")
        config_keys = (
            "spark.sql.files.openCostInBytes",
            "spark.sql.files.maxPartitionBytes",
        )
        is_small = col("size") < min(
            get_setting_bytes(self.spark, key) for key in config_keys
        )
        files_df = self._described(
            self._read(plain_text_urls, "binaryFile", {}), self.url
        )
        remaining_urls += [
            row["path"] for row in files_df.where(~is_small).select("path").collect()
        ]
        return files_df.where(is_small), remaining_urls

    def _with_upload_times(self, rows: DataFrame) -> DataFrame:
        if self._upload_times is None:
            return rows
        upload_times_df = with_size_statistics(
            self._upload_times.selectExpr("file_path", "modified_at AS _uploaded_at")
        )
        joined_df = lookup_join(rows, upload_times_df, "file_path", "left")
        return joined_df.withColumn(
            "modified_at", coalesce("_uploaded_at", "modified_at")
        ).drop("_uploaded_at")


class ScratchStage(Stage):
    """An initially empty stage in a scratch folder, for restoring files that were archived as rows.

    File names are escaped so they round-trip unchanged, even if a file system would reject or a stream would skip them.
    """

    def __init__(
        self, spark: SparkSession, upload_times: DataFrame | None = None
    ) -> None:
        super().__init__(spark, create_scratch_folder(spark, "stage"), upload_times)

    @property
    def name(self) -> str:
        """A fixed identifier, so an archived file counts as the same delivery wherever it is restored."""
        return "archive"

    def put(self, files: DataFrame) -> Stage:
        stored_path = col("file_path")
        for regex, replacement in _NAME_ESCAPES:
            stored_path = regexp_replace(stored_path, regex, replacement)
        return super().put(files.withColumn("file_path", stored_path))

    def _delivered_path(self, stored_path: str) -> str:
        return unquote(stored_path)

    def _file_path(self, stored_path: Column) -> Column:
        return _decode_uri(stored_path)


def build_hidden_path_pattern(pattern: str) -> str:
    """Restrict ``pattern`` to paths with a hidden component, which file streams skip."""
    return f"(?=(?s:.*){_HIDDEN_PATH.pattern})(?:{pattern})"


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing tasks. The default of one per path takes longer than reading a small delivery.

    The setting is session-wide, so wrap concurrent loads in one context, or the first load to finish will reset it.
    """
    return changed_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_target_parallelism(
                spark
            )
        },
    )


def _filter_by_path(rows: DataFrame, pattern: str | None) -> DataFrame:
    return rows.where(is_full_match(col("file_path"), pattern)) if pattern else rows


def _build_viewfs_mount(targets: Mapping[str, str]) -> tuple[str, dict[str, str]]:
    """Return a unique ``viewfs`` root and the Hadoop options that link each path under it to its target URI."""
    mount_table = f"mount{uuid.uuid4().hex}"
    return f"viewfs://{mount_table}", {
        f"fs.viewfs.mounttable.{mount_table}.link./{path}": uri
        for path, uri in targets.items()
    }


def normalize_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Convert a micro-batch from :meth:`Stage.arriving_lines` to the schema of :meth:`Stage.lines`."""
    return (batch_df if count_full_splits(batch_df) else packed(batch_df)).withColumn(
        "row", _read_order_id()
    )


def _read_order_id() -> Column:
    """Return a unique ID that increments by one for each row a task reads. Apply it before any shuffle."""
    return monotonically_increasing_id()


def _decode_uri(uri: Column) -> Column:
    """Percent-decode a URI. Plus signs are preserved because they are literal in the file URIs Spark reports."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def _split_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into one ``value`` per line, like the text reader. Latin-1 keeps the split byte-safe."""
    content, bom = col("content"), codecs.BOM_UTF8
    start = when(substring(content, 1, len(bom)) == lit(bom), len(bom) + 1).otherwise(1)
    split_df = files.withColumn(
        "pieces", split(decode(substr(content, start), "ISO-8859-1"), "\n")
    )
    n_lines = size("pieces") - (element_at("pieces", -1) == "").cast("int")
    lines_df = split_df.withColumn("value", explode(F.slice("pieces", 1, n_lines)))
    return lines_df.withColumn("value", encode("value", "ISO-8859-1").cast("string"))


def _line_columns() -> list[Column]:
    """Return ``split_start`` and ``line``, stripping a trailing CR to support CRLF. Other CRs are kept as data."""
    value = col("value")
    line = when(
        value.endswith("\r"), byte_substring(value, 1, octet_length(value) - 1)
    ).otherwise(value)
    return [col("split_start"), line.alias("line")]


def _upload(
    stage_url: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if stage_url.startswith("file:"):
        filesystem = LocalFileSystem()
        root = stage_url.removeprefix("file:")
    else:
        filesystem, root = FileSystem.from_uri(stage_url.replace("s3a://", "s3://", 1))
    for batch in batches:
        for file_path, modified_micros, content in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if ".." in file_path.split("/"):
                raise ValueError(f"{file_path!r} would lie outside the stage")
            use_gzip = content and file_path.endswith(".gz")
            _write_file_atomically(
                filesystem,
                f"{root}/{file_path}",
                gzip.compress(content, 1) if use_gzip else content,
                modified_micros,
            )
        yield pa.record_batch({"files": [batch.num_rows]})


def _write_file_atomically(
    filesystem: FileSystem, path: str, content: bytes, modified_micros: int
) -> None:
    """Write to a hidden temporary file and rename it, so readers and retried tasks never see a partial file."""
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.upload-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if isinstance(filesystem, LocalFileSystem):
        os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
    filesystem.move(temp_path, path)
