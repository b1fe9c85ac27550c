"""Written tables that cut lineage, kept in the cluster's shared checkpoint folder.

A long job writes its intermediate tables (account types, edges, cores,
daily edges, factors) and reads them back.  That bounds the plan a lost
executor has to recompute and lets several downstream steps share one scan.
The folder comes from the session's ``spark.checkpoint.dir``; every job run
takes a fresh sub-folder, so nothing outside it is ever overwritten.  A caller
may name the folder instead, to find the tables later or to continue from them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from flowscope.session import ensure_checkpoint_dir


class Workspace:
    """A folder of Parquet tables: ``root``, or a run-private one under the shared checkpoint folder.

    Tables that an earlier run has completed under ``root`` are read instead
    of computed again, so name a new folder when the input has changed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._named = root is not None
        if root is None:
            base = ensure_checkpoint_dir(spark).rstrip("/")
            root = f"{base}/tables-{uuid.uuid4().hex}"
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self, df: DataFrame | Callable[[], DataFrame], name: str,
              partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` (Parquet) and return the table read back.

        A function that makes the DataFrame is only called if the table is not there yet.
        """
        if self.has(name):
            return self.spark.read.parquet(self.path(name))
        return parquet_stage(df() if callable(df) else df, self.path(name), partition_by)

    def has(self, name: str) -> bool:
        """Whether an earlier run completed table ``name`` in the folder that the caller named."""
        if not self._named:
            return False
        try:
            self.spark.read.format("binaryFile").load(f"{self.path(name)}/_SUCCESS")
        except AnalysisException:
            return False
        return True


def parquet_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet dataset at ``path`` and read it back.

    The returned DataFrame starts from files, so its lineage is cut.  The
    write fails if ``path`` already exists; nothing is ever replaced.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
