"""Read a folder of gzip log archives into a DataFrame with one row per line."""

import gzip
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from quarterwatt.files import Folder
from quarterwatt.session import create_empty_df
from quarterwatt.sources.schemas import SERVICE_LOG

ARCHIVE_SUFFIX = ".gz"

# File names that Spark's reader skips as hidden, interprets as globs, or cannot parse as paths.
HADOOP_UNSAFE_NAME_PATTERN = re.compile(r"^[._]|[\\*?\[\]{}:]")
LINES_PER_BATCH = 4096


def list_archives(spark: SparkSession, folder: str) -> list[str]:
    """List the gzip archive names in ``folder``, ignoring other files and subfolders."""
    log_folder = Folder(spark, folder)
    if not log_folder.exists():
        raise FileNotFoundError(f"The log folder {folder} does not exist")
    return [name for name in log_folder.file_names() if name.endswith(ARCHIVE_SUFFIX)]


def read_log_folder(
    spark: SparkSession, folder: str, archives: Sequence[str] | None = None
) -> DataFrame:
    """Read the given archives (all by default) into a DataFrame with the ``service_log`` schema.

    ``line_no`` increases monotonically within a file but need not start at 1. Archives are read in parallel, each
    by a single task because gzip is not splittable. A corrupt archive fails the job.
    """
    file_names = list_archives(spark, folder) if archives is None else archives
    lines = create_empty_df(spark, SERVICE_LOG.schema)
    if safe_names := [
        name for name in file_names if not HADOOP_UNSAFE_NAME_PATTERN.search(name)
    ]:
        lines = lines.unionByName(_read_as_text(spark, folder, safe_names))
    if unsafe_names := [
        name for name in file_names if HADOOP_UNSAFE_NAME_PATTERN.search(name)
    ]:
        lines = lines.unionByName(_read_with_arrow(spark, folder, unsafe_names))
    return lines


def _read_as_text(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
    # Spark percent-encodes file names but leaves "+" as is. Escape it so url_decode does not turn it into a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return reader.text([f"{folder}/{name}" for name in file_names]).select(
        file_name.alias("file_name"),
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("log_line"),
    )


def _read_with_arrow(
    spark: SparkSession, folder: str, file_names: Sequence[str]
) -> DataFrame:
    uri = Folder(spark, folder).uri

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with (
                file_system.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as archive,
                gzip.open(
                    archive, "rt", encoding="utf-8", errors="replace"
                ) as text_file,
            ):
                for lines in batched(enumerate(text_file, start=1), LINES_PER_BATCH):
                    rows = [
                        {"file_name": name, "line_no": n, "log_line": line.rstrip("\n")}
                        for n, line in lines
                    ]
                    yield pa.RecordBatch.from_pylist(rows)

    files_df = spark.createDataFrame(pa.table({"name": file_names})).repartition(
        len(file_names), "name"
    )
    return files_df.mapInArrow(read_archives, SERVICE_LOG.schema)
