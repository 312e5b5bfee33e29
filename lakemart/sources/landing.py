"""Landing files: reading a landing tree, decoding bytes, copying bytes to the lake."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_SCHEMA = "path string, modified_at timestamp_ntz, size_bytes bigint, content binary"


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """A directory tree of raw files as a landing table, via Spark's ``binaryFile`` source.

    ``path`` is the file's path as Spark lists it.  Spark's file listing skips empty
    files and names starting with ``_`` or ``.``; a landing table built by
    other means keeps them.
    """
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return raw.select("path",
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                      F.col("length").alias("size_bytes"), "content")


def utf8_text(content: Column) -> Column:
    """File bytes decoded as UTF-8; null when the bytes are not valid UTF-8."""
    as_text = content.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text)


def _filesystem(root: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(root)


COPY_SCHEMA = ("path string, file_name string, file_type string, lake_name string, "
               "lake_path string, size_bytes bigint, status string")


def copy_files_to_lake(files: DataFrame, lake_root: str) -> DataFrame:
    """Write each row's ``content`` to ``lake_root/lake_path`` on the executors.

    Each file is written, then read back and compared; ``status`` is
    ``copied`` when the lake holds exactly the bytes, else ``failed`` (the
    error does not stop other files).  Uses ``pyarrow.fs``, which reaches
    local, HDFS and object-store roots alike.
    """
    root = lake_root.rstrip("/")

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        made_dirs: set[str] = set()
        for pdf in batches:
            statuses = []
            for lake_path, content in zip(pdf["lake_path"], pdf["content"]):
                data = bytes(content) if content is not None else b""
                target = f"{base.rstrip('/')}/{lake_path}"
                try:
                    folder = target.rsplit("/", 1)[0]
                    if folder not in made_dirs:
                        filesystem.create_dir(folder, recursive=True)
                        made_dirs.add(folder)
                    with filesystem.open_output_stream(target) as out:
                        out.write(data)
                    with filesystem.open_input_stream(target) as back:
                        ok = back.read() == data
                    statuses.append("copied" if ok else "failed")
                except Exception:  # a failed copy is reported, never fatal
                    statuses.append("failed")
            yield pdf.drop(columns=["content"]).assign(status=statuses)

    cols = ["path", "file_name", "file_type", "lake_name", "lake_path", "size_bytes", "content"]
    return files.select(*cols).mapInPandas(copy, COPY_SCHEMA)
