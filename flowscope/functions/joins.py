"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have before it is shuffled instead
# of broadcast.  A few million narrow rows stay well under executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when it has at most ``max_rows`` rows.

    Larger sides are returned unchanged and Spark plans a shuffle join;
    adaptive execution then splits skewed keys.
    """
    return F.broadcast(side) if fits_broadcast(side, max_rows) else side


def spread(side: DataFrame) -> DataFrame:
    """Mark ``side`` to be joined where its keys are shuffled to, never through a broadcast.

    A table of addresses or lists looks small in its files, but a broadcast
    holds it unpacked in the driver.  For joins that are repeated round after
    round, or whose sides grow with the input, that adds up; adaptive
    execution still splits skewed keys.
    """
    return side.hint("merge")


def fits_broadcast(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``side`` has at most ``max_rows`` rows.

    The count is an action, so callers pass a table that is already written:
    counting it reads only file metadata.
    """
    return side.count() <= max_rows


def hot_keys(table: DataFrame, *columns: str, hot_share: float = 0.01, sample_fraction: float = 0.001,
             seed: int = 17) -> dict[str, list]:
    """For each of ``columns`` (of one type), the values that at least ``hot_share`` of a sample of the rows have.

    One pass over a written table serves all joins that follow.  At most
    ``1 / hot_share`` values of a column can reach the threshold, so the lists
    are small by construction.
    """
    sample = table.select(*columns).sample(fraction=sample_fraction, seed=seed)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("key")) for c in columns]))
    threshold = max(1.0, hot_share * sample.count())
    counts = sample.select(values.alias("value")).select("value.*").where("key is not null").groupBy("column", "key").count()
    found = {c: [] for c in columns}
    for row in counts.where(F.col("count") >= threshold).collect():
        found[row["column"]].append(row["key"])
    return found


def lookup_join(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, how: str = "left",
                small: bool = False, hot: list | None = None) -> DataFrame:
    """Join ``fact`` to a lookup table (few rows per ``lookup_key``), robust to hot keys.

    A lookup that is ``small`` (see :func:`fits_broadcast`) is broadcast.
    Otherwise the rows of the ``hot`` keys (see :func:`hot_keys`) are split
    off by filters that reach the scan and meet a broadcast of just their
    lookup rows; rows without a key go with them, as they match nothing.
    Only the remaining rows are shuffled, so a key carrying a third of all
    rows never lands in one task.  ``how`` is ``left``, ``inner`` or
    ``left_semi``; the lookup columns other than its key are appended (none
    for ``left_semi``).
    """
    if how not in ("left", "inner", "left_semi"):
        raise ValueError("how must be 'left', 'inner' or 'left_semi'")
    keyed = lookup.withColumnRenamed(lookup_key, "_lookup_key")

    def join(f: DataFrame, lk: DataFrame) -> DataFrame:
        out = f.join(lk, F.col(fact_key) == F.col("_lookup_key"), how)
        return out if how == "left_semi" else out.drop("_lookup_key")

    if small:
        return join(fact, F.broadcast(keyed))
    hot = hot or []
    apart = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    hot_lookup = F.broadcast(keyed.where(F.col("_lookup_key").isin(hot)))
    return join(fact.where(apart), hot_lookup).unionByName(join(fact.where(~apart), keyed))


def lookup_both(fact: DataFrame, first: tuple[DataFrame, str, str], second: tuple[DataFrame, str, str], how: str,
                small: bool) -> DataFrame:
    """Two lookups in a row, each given as (lookup, fact key, lookup key).

    Hot keys of both are taken from ``fact`` before any join.
    """
    hot = {} if small else hot_keys(fact, first[1], second[1])
    for lookup, fact_key, lookup_key in (first, second):
        fact = lookup_join(fact, lookup, fact_key, lookup_key, how, small, hot.get(fact_key))
    return fact
