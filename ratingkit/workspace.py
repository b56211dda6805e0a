"""Where jobs keep the tables they write.

Intermediate and result tables are written as Parquet under the folder the
session names in ``spark.checkpoint.dir``, which on a cluster must be shared
storage so that a lost executor never loses a finished stage. Each Python
process writes into a fresh sub-folder of its own and never deletes anything.

Tables that many jobs read (the validated rating view, the split) are built once
per session and state of the input: ``cached_table`` remembers where it wrote them.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_lock = threading.Lock()
_memo: dict[tuple, str] = {}
_run_id = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a private
    temporary folder is created and registered as the checkpoint folder. On a
    cluster a missing setting is an error: a machine-local folder would not
    survive the loss of the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        root = tempfile.mkdtemp(prefix="ratingkit-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for a table called ``name``."""
    base = checkpoint_root(spark).rstrip("/")
    return f"{base}/ratingkit-{_run_id}/{name}-{uuid.uuid4().hex[:10]}"


#: Texts that repeat (titles, genres) stay in a file's dictionary up to this size instead of being spelt out in every row.
DICTIONARY_BYTES = 16 << 20


def write_table(
    df: DataFrame, name: str, partition_by: list[str] | None = None, parts: dict[str, Sequence[str]] | None = None
) -> str:
    """Write ``df`` as a new Parquet table and return its path.

    ``parts`` may name one column to partition by and all values that it has. They are then written
    one after another, for which Spark need not sort the rows, as it does for ``partition_by``.
    """
    path = new_path(df.sparkSession, name)

    def write(rows: DataFrame, to: str) -> None:
        writer = rows.write.mode("errorifexists").option("compression", "zstd")
        writer = writer.option("parquet.dictionary.page.size", DICTIONARY_BYTES)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(to)

    if not parts:
        write(df, path)
    for column, values in (parts or {}).items():
        for value in values:
            write(df.where(F.col(column) == value).drop(column), f"{path}/{column}={value}")
    return path


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and read it back, cutting its lineage.

    Later plans then start from files with exact size statistics, so Spark
    can decide joins on real sizes, and a lost executor costs no recomputation.
    """
    path = write_table(df, name, partition_by)
    return df.sparkSession.read.parquet(path)


#: Up to so many keys, a written table of keys goes to every task that reads rows with them.
SENT_KEYS = 2_000_000


def sent(table: DataFrame) -> DataFrame:
    """A written table of keys, marked to be sent to the rows it is joined with unless it is too large."""
    return F.broadcast(table) if table.count() <= SENT_KEYS else table


def cached_table(
    spark: SparkSession,
    key: tuple[Hashable, ...],
    build: Callable[[], DataFrame],
    name: str,
    partition_by: list[str] | None = None,
    parts: dict[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Build and write a table once per application and ``key``, then reuse it; see :func:`write_table`."""
    memo_key = (spark.sparkContext.applicationId, *key)
    with _lock:
        path = _memo.get(memo_key)
    if path is None or not _exists(spark, path):
        path = write_table(build(), name, partition_by, parts)
        with _lock:
            _memo[memo_key] = path
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    if "://" not in path or path.startswith("file:"):
        return os.path.exists(path.removeprefix("file:"))
    return True


RATING_TABLES = ("ratings", "titles", "rating_lines", "title_lines")


def input_key(root: str, tables: tuple[str, ...] = RATING_TABLES) -> tuple:
    """A key for what the named tables of an input folder hold now.

    A file that is added, removed, grown or replaced changes the key, so tables
    kept under the old one are built again from the new data. Other tables of the folder don't count.
    """
    spark = SparkSession.active()
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    states = []
    for name in tables:
        table = spark._jvm.org.apache.hadoop.fs.Path(path, f"{name}.parquet")
        if files.exists(table):
            held = files.getContentSummary(table)
            changed = files.getFileStatus(table).getModificationTime()
            states.append((name, changed, held.getLength(), held.getFileCount()))
    return (str(files.makeQualified(path)), *states)
