"""The landing area: CSV files delivered by partner organisations.

A landing area is seen as a DataFrame of file versions with at least
``path``, ``dir_path``, ``file_name``, ``modified_at`` and ``content`` (the
whole file as UTF-8 text). It comes either from a table of deliveries (one
row per delivered file version) or from a real folder. Folders are listed here, as
Spark's own file source leaves out names that begin with '_' or '.'.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Folders the loaders scan: /landing/<org>/inbound, not its subfolders.
INBOUND_FOLDER_PATTERN = r"^/landing/[^/]+/inbound$"
# A CSV file is one whose name ends in exactly this suffix (case-sensitive).
CSV_SUFFIX = ".csv"


def file_path(dir_col: str | Column = "dir_path", name_col: str | Column = "file_name") -> Column:
    d = F.col(dir_col) if isinstance(dir_col, str) else dir_col
    n = F.col(name_col) if isinstance(name_col, str) else name_col
    return F.concat(d, F.lit("/"), n)


def is_inbound_csv(folder_pattern: str = INBOUND_FOLDER_PATTERN,
                   suffix: str = CSV_SUFFIX) -> Column:
    return F.col("dir_path").rlike(folder_pattern) & F.col("file_name").endswith(suffix)


def latest_versions(deliveries: DataFrame) -> DataFrame:
    """One row per path holding its latest delivery: the largest
    ``modified_at``, then the largest ``file_id`` (which names one delivery).

    The latest delivery is picked from the narrow columns alone; file contents
    take no part in that, and are not even read where no later step uses them.
    """
    with_path = deliveries.withColumn("path", file_path())
    latest = with_path.groupBy("path").agg(
        F.max(F.struct("modified_at", "file_id")).alias("_v")).select(F.col("_v.file_id"))
    return with_path.join(latest, "file_id", "left_semi").select(
        "path", *[c for c in with_path.columns if c != "path"])


def csv_inventory(deliveries: DataFrame, folder_pattern: str = INBOUND_FOLDER_PATTERN,
                  suffix: str = CSV_SUFFIX) -> DataFrame:
    """The CSV files currently in the scanned folders, with their size in
    UTF-8 bytes and the content of their latest version."""
    scanned = deliveries.filter(is_inbound_csv(folder_pattern, suffix))
    return latest_versions(scanned).withColumn("length", F.octet_length("content").cast("long"))


def inventory_columns() -> list[str]:
    return ["path", "org_code", "dir_path", "file_name", "file_id", "length", "owner",
            "created_at", "modified_at"]


def list_landing_folder(spark: SparkSession, folder: str, suffix: str = CSV_SUFFIX) -> DataFrame:
    """The files directly in `folder`, and in each ``landing/<org>/inbound`` folder below it,
    whatever their names begin with: landing-area file versions without their contents.

    ``path`` runs from ``/landing`` on, or is the bare name with a '/' before it; ``location`` is the
    place below ``folder``. Owner and creation time are not told by file systems alike and stay NULL.
    """
    store, root = fs.FileSystem.from_uri(folder)
    root, files = root.rstrip("/"), []
    for info in store.get_file_info(fs.FileSelector(root, recursive=True)):
        inbound = re.search(r"/landing/([^/]+)/inbound/[^/]+\Z", info.path)
        location = info.path[len(root):]
        if info.type == fs.FileType.File and location.endswith(suffix) and (inbound or location.count("/") == 1):
            path = inbound[0] if inbound else location
            files.append((path, inbound[1] if inbound else None, *path.rsplit("/", 1), location, info.size, info.mtime.replace(tzinfo=None)))
    listed = spark.createDataFrame(files, "path string, org_code string, dir_path string, file_name string, location string, "
                                          "length long, modified_at timestamp_ntz")
    return listed.withColumns({"file_id": F.xxhash64("path"), "owner": F.lit(None).cast("string"),
                               "created_at": F.lit(None).cast("timestamp_ntz")})


def read_landing_folder(spark: SparkSession, folder: str, suffix: str = CSV_SUFFIX) -> DataFrame:
    """The files of `list_landing_folder` with their whole ``content``, decoded as UTF-8."""
    @F.arrow_udf(StringType())
    def content(locations: pa.Array) -> pa.Array:
        store, root = fs.FileSystem.from_uri(folder)
        texts = []
        for location in locations.to_pylist():
            with store.open_input_file(root.rstrip("/") + location) as file:
                texts.append(file.read().decode("utf-8", "replace"))
        return pa.array(texts, pa.string())

    return list_landing_folder(spark, folder, suffix).withColumn("content", content("location"))
