"""Incremental source file discovery: list files first, then read only the new ones.

A file version is identified by its source, id or path, modification time and, for folder sources,
size. The ``digest`` of these fields needs only a listing, so content is never fetched for files
that were already ingested or have no target table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators.frames import union_all
from tallyworks.operators.membership import bloom_might_contain
from tallyworks.sources.filesystem import Folder

SOURCE_FILE_TABLES = ("raw_files", "upload_files")
LISTING_COLUMNS = [
    "source",
    "file_id",
    "folder",
    "file_name",
    "modified_at",
    "file_size",
]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Maximum number of file ids pushed down as an IN list. Above this, a Bloom filter is used.
NAMED_FILES = 20_000


def from_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming tables of files, setting ``source`` to each table's name."""
    null_size = F.lit(None).cast("bigint")
    return union_all(
        df.withColumns({"source": F.lit(name), "file_size": null_size})
        for name, df in tables.items()
    )


def from_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under a folder recursively. Spark skips empty and hidden files."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return select_file_metadata(files, path, F.col("content").alias("file_bytes"))


def read_folder_lines(
    spark: SparkSession, path: str, separator: bytes = b"\n"
) -> DataFrame:
    """Read a folder recursively, one binary ``line`` per row. Each task reads a file ``split``."""
    lines = spark.read.text(path, lineSep=separator.decode(), recursiveFileLookup=True)
    split = F.col("_metadata.file_block_start").alias("split")
    return select_file_metadata(
        lines, path, split, F.col("value").cast("binary").alias("line")
    )


def select_file_metadata(
    scan_df: DataFrame, path: str, *content_cols: Column
) -> DataFrame:
    """Select ``LISTING_COLUMNS`` and ``content_cols`` from a batch or streaming folder scan.

    The folder name identifies the upload. With a glob such as 'drops/*', each matching folder is an
    upload. The metadata comes from the listing, so Spark filters on it before opening any file.
    """
    parent = Folder(scan_df.sparkSession, path).qualified().rpartition("/")[0]
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    # Streaming paths include an empty URI authority, as in 'file:///', which batch paths omit.
    relative_path = F.substr(
        F.regexp_replace(decoded_path, r"\A(\w+):///", "$1:/"), F.lit(len(parent) + 2)
    )
    since_epoch = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    )
    return scan_df.select(
        F.lit("folder").alias("source"),
        F.xxhash64(relative_path).alias("file_id"),
        F.regexp_replace(relative_path, r"/[^/]*\z", "").alias("folder"),
        F.substring_index(relative_path, "/", -1).alias("file_name"),
        F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}").alias("modified_at"),
        F.col("_metadata.file_size"),
        *content_cols,
    )


def digest() -> Column:
    """Return the metadata hash that uniquely identifies a file version."""
    version_key = "struct(source, file_id, folder, file_name, string(modified_at) AS at, file_size)"
    return F.md5(F.to_json(F.expr(version_key)))


def list_new_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """List the distinct files not in the registry, with their ``digest`` and ``copies`` count."""
    listing = files.groupBy(*LISTING_COLUMNS).agg(F.count("*").alias("copies"))
    return listing.withColumn("digest", digest()).join(registry, "digest", "left_anti")


def fetch_file_contents(files: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter ``files`` to the ``wanted`` listing from ``list_new_files`` and add ``digest``.

    Uses predicate pushdown to keep file contents out of joins. Above ``NAMED_FILES`` files, the
    result may include rare Bloom filter false positives from the same time range.
    """
    ids_subquery = wanted.limit(NAMED_FILES + 1).agg(F.collect_list("file_id")).scalar()
    time_bounds = [
        agg_func("modified_at").cast("string") for agg_func in (F.min, F.max)
    ]
    ids, min_ts, max_ts, max_copies = wanted.agg(
        ids_subquery, *time_bounds, F.max("copies")
    ).first()
    if not ids:
        return files.withColumn("digest", digest()).limit(0)
    predicate = f"modified_at >= TIMESTAMP_NTZ '{min_ts}' AND modified_at <= TIMESTAMP_NTZ '{max_ts}'"
    if len(ids) <= NAMED_FILES:
        predicate += f" AND file_id IN ({', '.join(f'{file_id}L' for file_id in ids)})"
    filtered_df = files.filter(predicate).withColumn("digest", digest())
    if len(ids) > NAMED_FILES:
        filtered_df = filtered_df.filter(
            bloom_might_contain(wanted, ["source", "file_id", "modified_at"])
        )
    return filtered_df.dropDuplicates(["digest"]) if max_copies > 1 else filtered_df
