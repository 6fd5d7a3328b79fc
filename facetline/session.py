"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "facetline",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with UTC time and adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster sets it; a job never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared folder")
        # A single-machine session has no shared storage to name; its own
        # scratch folder is shared by every task of it.
        root = tempfile.mkdtemp(prefix="facetline-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


MADE: set[str] = set()
"""Scratch folders that this process has made and not removed again."""


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for intermediate tables."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    MADE.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` named in this process; any other path is refused."""
    if path not in MADE:
        raise ValueError(f"not a scratch folder of this process: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    MADE.discard(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders made inside the block once it ends.

    For blocks that write their result elsewhere: frames that still read a table staged inside can't be used afterwards.
    """
    before = set(MADE)
    try:
        yield
    finally:
        for path in MADE - before:
            remove_scratch(spark, path)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint
    folder and return the table read back.

    Used for a base that several branches of one plan consume: each branch
    then scans only the columns it needs from the written files instead of
    recomputing the base (its scans, shuffles and windows), and a lost
    executor re-reads files rather than replaying the lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
