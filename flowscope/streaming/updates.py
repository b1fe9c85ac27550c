"""Account types and balances that are kept up to date as exports arrive in parts.

An inbox holds one folder per export (``ledger_transfers``, ``ledger_blocks``,
``ledger_transactions``) and in it one folder of JSON lines per part.  A part
must be complete when its folder appears.  Its name, together with that of the
export, tells it apart, so a part that is delivered again, in the same inbox
or in another one, is recognised and not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import upkeep
from flowscope.sources.stage import parquet_stage
from flowscope.sources.tables import RAW_SCHEMAS, parse_json_lines


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(place) if f.isDirectory()) if files.exists(place) else []


class AccountTable:
    """Types and balances of all accounts, saved in the folder ``root``.

    Every update writes a new version: the merged summaries (``accounts``) and
    then the names of all parts in them (``complete``).  A version counts once
    both are complete, so an update that fails leaves the last one in force
    and can simply be run again.  It reads the new parts and the summaries,
    never an earlier part.  Run one update at a time.  Old versions are kept;
    any but the last may be deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self) -> list[int]:
        return sorted(int(name.removeprefix("version-")) for name in _folders(self.spark, self.root)
                      if name.startswith("version-"))

    def _latest(self) -> str | None:
        """Folder of the last complete version."""
        for version in reversed(self._versions()):
            folder = f"{self.root}/version-{version:08d}"
            if "complete" in _folders(self.spark, folder):
                return folder
        return None

    def parts(self) -> set[str]:
        """Names of the parts that the saved result covers, as ``export/part``."""
        latest = self._latest()
        return {row["part"] for row in self.spark.read.parquet(f"{latest}/complete").collect()} if latest else set()

    def read(self) -> DataFrame:
        """The saved result: ``account``, ``user_type``, ``balance`` and ``last_date``."""
        latest = self._latest()
        if latest is None:
            raise ValueError(f"no accounts are saved in {self.root}")
        return upkeep.types_and_balances(self.spark.read.parquet(f"{latest}/accounts"))

    def _save(self, summary: DataFrame, parts: set[str], unreadable: list[tuple[str, DataFrame]]) -> None:
        folder = f"{self.root}/version-{max(self._versions(), default=0) + 1:08d}"
        parquet_stage(summary, f"{folder}/accounts")
        for name, lines in unreadable:
            parquet_stage(lines, f"{folder}/unreadable/{name}")
        parquet_stage(self.spark.createDataFrame([(p,) for p in sorted(parts)], "part string").coalesce(1), f"{folder}/complete")

    def start(self, dao_accounts: DataFrame) -> None:
        """Save the list of fund accounts as the first version, unless there is one."""
        if self._latest() is None:
            self._save(upkeep.fund_summary(dao_accounts), set(), [])

    def update(self, inbox: str) -> list[str]:
        """Apply all parts in ``inbox`` that are new, and return their names.

        Lines that are not valid JSON are left out and saved beside the new
        version (``unreadable``).
        """
        known, latest = self.parts(), self._latest()
        summaries = [self.spark.read.parquet(f"{latest}/accounts")] if latest else []
        new, unreadable = [], []
        for name, summarize in upkeep.EXPORTS.items():
            arrived = [p for p in _folders(self.spark, f"{inbox.rstrip('/')}/{name}") if f"{name}/{p}" not in known]
            if not arrived:
                continue
            lines = self.spark.read.text([f"{inbox.rstrip('/')}/{name}/{p}" for p in arrived])
            good, bad = parse_json_lines(lines, RAW_SCHEMAS[name])
            summaries.append(summarize(good))
            unreadable.append((name, bad))
            new += [f"{name}/{p}" for p in arrived]
        if new:
            self._save(upkeep.merge(*summaries), known | set(new), unreadable)
        return new
