"""Principal components of the snapshot matrices.

X (T days x L columns, per core) is short and wide: T grows with the
calendar, L with the graph.  Everything proportional to L stays on the
executors:

1. The Gram matrix G0 = P P^T over the days that have cells is a self-join
   of the sparse cells on the column, aggregated per (day, day) pair;
   partial aggregation keeps the shuffle at most D^2 rows per task.
2. X = H P (H = I - 11^T/T) lies in the span of the D non-empty days plus
   one vector for the block of empty days (they are all equal in X).  In
   that orthonormal basis the (D+1) x (D+1) Gram matrix of X follows from
   G0 and T alone, so a long calendar with few active days costs nothing.
   Each core's small matrix is decomposed with ``numpy.linalg.eigh`` inside
   one ``applyInPandas`` task; D only grows with the calendar.
3. Singular values are sqrt(eigenvalues); components below 1e-6 of the
   largest are dropped.  Each left singular vector is signed so that its
   largest-magnitude entry (compared at 9 decimals, earliest day on a tie)
   is positive.
4. V = P^T U S^-1 by a join of the cells with U; no centring term is needed
   because every kept u is orthogonal to the ones vector.

The decomposition is kept compact: U rows for the non-empty days, plus one
row per component with ``day_idx = -1`` holding the value shared by every
empty day.  :func:`expand_u` produces the dense daily series when a job
needs them.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.joins import broadcast_if_small, fits_broadcast
from flowscope.operators.matrix import CORES, _core_columns

RANK_TOLERANCE = 1e-6
# day_idx of the compact U row that stands for every empty day.
EMPTY_DAYS = -1

_EIG_SCHEMA = "core string, component int, sigma double, day_idx int, weight double"


def gram_matrix(cells_idx: DataFrame) -> DataFrame:
    """G0 = P P^T per core: ``(core, i, j, g)`` for day pairs ``i <= j`` that share a column; G0 is symmetric."""
    a = cells_idx.select("core", "col_idx", F.col("day_idx").alias("i"), F.col("value").alias("vi"))
    b = cells_idx.select("core", "col_idx", F.col("day_idx").alias("j"), F.col("value").alias("vj"))
    return (a.join(b, ["core", "col_idx"]).where("i <= j")
            .groupBy("core", "i", "j").agg(F.sum(F.col("vi") * F.col("vj")).alias("g")))


def reduced_gram(g0: np.ndarray, num_days: int) -> np.ndarray:
    """Gram matrix of X = H P in the basis (non-empty days, normalized empty-day block).

    ``g0`` is P P^T over the D non-empty days of a T-day matrix.  With
    E = T - D empty days the result is (D+1) x (D+1), or D x D when E = 0.
    """
    d = g0.shape[0]
    e = num_days - d
    s = g0.sum(axis=1)
    tot = s.sum()
    t = float(num_days)
    ones = np.ones(d)
    a = g0 - np.outer(s / t, ones) - np.outer(ones, s / t) + (tot / t ** 2) * np.outer(ones, ones)
    if e == 0:
        return a
    b = -np.sqrt(e) * (s / t - (tot / t ** 2) * ones)
    m = np.empty((d + 1, d + 1))
    m[:d, :d] = a
    m[:d, d] = b
    m[d, :d] = b
    m[d, d] = e * tot / t ** 2
    return m


def _first_missing(days: np.ndarray, num_days: int) -> int:
    """Smallest day index in [0, num_days) that is not in the sorted ``days``."""
    expected = np.arange(days.size)
    gaps = np.flatnonzero(days != expected)
    return int(expected[gaps[0]]) if gaps.size else int(days.size) if days.size < num_days else -1


def decompose_gram(days: np.ndarray, g0: np.ndarray, num_days: int,
                   tolerance: float = RANK_TOLERANCE) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """SVD of X from P P^T over its non-empty days.

    ``days`` are the sorted day indexes of the rows of ``g0``.  Returns the
    singular values, U on those days (D x r) and U's common value on the
    empty days (length r, ``None`` when every day has cells), sign-fixed.
    """
    d = days.size
    e = num_days - d
    m = reduced_gram(g0, num_days)
    evals, evecs = np.linalg.eigh((m + m.T) / 2.0)
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    sigma = np.sqrt(np.clip(evals, 0.0, None))
    if sigma.size == 0 or sigma[0] <= 0.0:
        return np.zeros(0), np.zeros((d, 0)), (np.zeros(0) if e else None)
    keep = sigma >= tolerance * sigma[0]
    sigma, w = sigma[keep], evecs[:, keep]
    u_days = w[:d, :].copy()
    u_empty = w[d, :] / np.sqrt(e) if e else None
    first_empty = _first_missing(days, num_days) if e else -1
    for c in range(sigma.size):
        mags = np.round(np.abs(u_days[:, c]), 9)
        best_mag = mags.max() if d else -1.0
        best_day = int(days[np.flatnonzero(mags == best_mag)[0]]) if d else num_days
        value = u_days[np.flatnonzero(days == best_day)[0], c] if d else 0.0
        if e:
            m_empty = round(abs(float(u_empty[c])), 9)
            if m_empty > best_mag or (m_empty == best_mag and first_empty < best_day):
                value = u_empty[c]
        if value < 0:
            u_days[:, c] = -u_days[:, c]
            if e:
                u_empty[c] = -u_empty[c]
    return sigma, u_days, u_empty


def sign_fix(u: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive (9 decimals, earliest row wins)."""
    u = u.copy()
    for c in range(u.shape[1]):
        mags = np.round(np.abs(u[:, c]), 9)
        row = int(np.flatnonzero(mags == mags.max())[0])
        if u[row, c] < 0:
            u[:, c] = -u[:, c]
    return u


def _eig_task(num_days: int, tolerance: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        core = pdf["core"].iloc[0]
        days = np.unique(np.concatenate([pdf["i"].to_numpy(), pdf["j"].to_numpy()]))
        i, j = np.searchsorted(days, pdf["i"]), np.searchsorted(days, pdf["j"])
        g0 = np.zeros((days.size, days.size))
        g0[i, j] = g0[j, i] = pdf["g"].to_numpy()
        sigma, u_days, u_empty = decompose_gram(days, g0, num_days, tolerance)
        r = sigma.size
        rows_days = np.append(days, EMPTY_DAYS) if u_empty is not None else days
        weights = np.vstack([u_days, u_empty[None, :]]) if u_empty is not None else u_days
        n = rows_days.size
        return pd.DataFrame({
            "core": core,
            "component": np.repeat(np.arange(1, r + 1, dtype=np.int32), n),
            "sigma": np.repeat(sigma, n),
            "day_idx": np.tile(rows_days.astype(np.int32), r),
            "weight": weights.T.reshape(-1),
        })
    return run


def snapshot_decomposition(cells_idx: DataFrame, num_days: int,
                           tolerance: float = RANK_TOLERANCE) -> DataFrame:
    """Singular values and compact left singular vectors of each core's centred matrix X.

    ``cells_idx`` holds ``(core, day_idx, col_idx, value)`` of P over a
    ``num_days``-day spine.  Returns ``(core, component, sigma, day_idx,
    weight)``: U[day, component] for every day with cells, plus a row with
    ``day_idx = -1`` carrying the value of every empty day.  Stage the
    result before using it twice, since it runs Python tasks.
    """
    # Ship this module's task code with the task, so Python workers need only NumPy and pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (gram_matrix(cells_idx).groupBy("core")
            .applyInPandas(_eig_task(num_days, tolerance), _EIG_SCHEMA))


def factors(eig: DataFrame, cells_idx: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split :func:`snapshot_decomposition` rows into compact U and S, and derive V.

    Returns ``u (core, day_idx, component, weight)`` in compact form (see
    :func:`expand_u`), ``s (core, component, sigma)`` and ``v (core, col_idx,
    component, loading)`` from :func:`right_vectors`.
    """
    return compact_u(eig), singular_values(eig), right_vectors(eig, cells_idx)


def compact_u(eig: DataFrame) -> DataFrame:
    """U rows for days with edges plus one shared row per component for all empty days."""
    return eig.select("core", "day_idx", "component", "weight")


def singular_values(eig: DataFrame) -> DataFrame:
    return eig.groupBy("core", "component").agg(F.first("sigma").alias("sigma"))


# Largest number of per-day weight rows (both cores) that are broadcast into
# the V computation; each row holds the weights of one block of components.
MAX_BROADCAST_DAYS = 50_000
# Components that are summed side by side in one row.
COMPONENT_BLOCK = 32


def right_vectors(eig: DataFrame, cells_idx: DataFrame, columns: DataFrame | None = None,
                  cores: tuple[str, ...] = CORES) -> DataFrame:
    """V = P^T U S^-1 as ``(core, col_idx, component, loading)``.

    The components are cut into blocks, and each day's row of U S^-1 into one
    array per block.  Every cell scales its day's arrays, and plain sums per
    column and component add them up, inside each task before the shuffle; so
    memory does not grow with the number of days that a column has.  No
    centring term is needed because every kept u is orthogonal to the ones
    vector.

    Columns without cells in a core have loading 0 there.  Given the pruned
    ``columns``, V has their rows too, and the node pair of every column as
    ``from_id`` and ``to_id``; otherwise those rows are left out.
    """
    block = F.floor((F.col("component") - 1) / COMPONENT_BLOCK).cast("int")
    place = (F.col("component") - 1) % COMPONENT_BLOCK
    per_day = (eig.where(F.col("day_idx") >= 0).groupBy("core", "day_idx", block.alias("_block"))
               .agg(F.array(*[F.coalesce(F.max(F.when(place == i, F.col("weight") / F.col("sigma"))), F.lit(0.0))
                              for i in range(COMPONENT_BLOCK)]).alias("_w")))
    sums = [F.sum(F.col("_w")[i] * F.col("value")) for i in range(COMPONENT_BLOCK)]
    summed = (cells_idx.join(broadcast_if_small(per_day, MAX_BROADCAST_DAYS), ["core", "day_idx"])
              .groupBy("core", "col_idx", "_block").agg(F.array(*sums).alias("_v")))
    ranks = eig.groupBy("core").agg(F.max("component").alias("_rank"))
    pair = []
    if columns is not None:
        pair = ["from_id", "to_id"]
        blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col("_rank") - 1) / COMPONENT_BLOCK).cast("int")))
        every = (columns.select(F.explode(F.array(*[F.lit(c) for c in cores])).alias("core"), "col_idx", *pair)
                 .join(F.broadcast(ranks.select("core", blocks.alias("_block"))), "core"))
        summed = (every.join(summed, ["core", "col_idx", "_block"], "left")
                  .withColumn("_v", F.coalesce("_v", F.array_repeat(F.lit(0.0), COMPONENT_BLOCK))))
    # The last block is padded.
    return (summed.select("core", "col_idx", *pair, "_block", F.posexplode("_v").alias("_pos", "loading"))
            .withColumn("component", (F.col("_block") * COMPONENT_BLOCK + F.col("_pos") + 1).cast("int"))
            .join(F.broadcast(ranks), "core").where(F.col("component") <= F.col("_rank"))
            .select("core", "col_idx", *pair, "component", "loading"))


def expand_u(u: DataFrame, spine: DataFrame, components: DataFrame | None = None,
             partitions: int | None = None, cores: tuple[str, ...] = CORES) -> DataFrame:
    """Dense U ``(core, day_idx, component, weight)`` for every spine day.

    ``components`` optionally restricts the expansion to ``(core,
    component)`` pairs.  Empty days take their component's shared value
    from the broadcast compact rows; the empty-day list is spread over
    ``partitions`` tasks first, so the dense rows are produced in parallel.
    Its size is days x components, independent of the number of edges.
    """
    if components is not None:
        u = u.join(F.broadcast(components.select("core", "component")), ["core", "component"])
    explicit = u.where(F.col("day_idx") >= 0)
    shared = u.where(F.col("day_idx") == EMPTY_DAYS).select("core", "component", "weight")
    n = partitions or int(u.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_days = spine.select(F.explode(F.array(*[F.lit(c) for c in cores])).alias("core"), "day_idx")
    empty_days = (all_days.join(explicit.select("core", "day_idx").distinct(), ["core", "day_idx"], "left_anti")
                  .repartition(n, "day_idx"))
    filled = empty_days.join(F.broadcast(shared), "core").select("core", "day_idx", "component", "weight")
    return explicit.unionByName(filled)


def spread_to_days(per_day: DataFrame, spine: DataFrame, value_cols: list[str],
                   cores: tuple[str, ...] = CORES) -> DataFrame:
    """Give every spine day of every core the values computed per compact U row.

    ``per_day`` holds ``(core, day_idx, *value_cols)`` aggregated over the
    compact U: days with edges have their own row, ``day_idx = -1`` holds
    the value shared by all empty days.  Active days take their own row and
    empty days the shared one, via one join with a table of at most two rows
    per core and day.  Returns ``(core, day_idx, date, *value_cols)``.
    """
    days = spine.select(F.explode(F.array(*[F.lit(c) for c in cores])).alias("core"), "day_idx", "date")
    explicit = per_day.where(F.col("day_idx") >= 0)
    shared = per_day.where(F.col("day_idx") == EMPTY_DAYS).select(
        "core", *[F.col(c).alias(f"_shared_{c}") for c in value_cols])
    marked = explicit.withColumn("_active", F.lit(True))
    joined = days.join(marked, ["core", "day_idx"], "left").join(F.broadcast(shared), "core", "left")
    return joined.select("core", "day_idx", "date", *[
        F.when(F.col("_active"), F.col(c)).otherwise(F.col(f"_shared_{c}")).alias(c) for c in value_cols])


def factor_shapes(s: DataFrame, num_days: int, num_columns: int,
                  cores: tuple[str, ...] = CORES) -> DataFrame:
    """Per core: U is T x r, s has r values, V is L x r."""
    spark = s.sparkSession
    base = spark.createDataFrame([(c,) for c in cores], "core string")
    r = s.groupBy("core").agg(F.count(F.lit(1)).alias("r"))
    joined = base.join(r, "core", "left").select("core", F.coalesce("r", F.lit(0)).cast("bigint").alias("r"))
    return joined.select("core", F.lit(num_days).cast("bigint").alias("u_rows"), F.col("r").alias("u_cols"),
                         F.col("r").alias("s_len"), F.lit(num_columns).cast("bigint").alias("v_rows"),
                         F.col("r").alias("v_cols"))


def singular_spectrum(s: DataFrame) -> DataFrame:
    """Singular values of both cores side by side by component."""
    return (s.groupBy("component")
            .agg(F.max(F.when(F.col("core") == "LT", F.col("sigma"))).alias("sigma_lt"),
                 F.max(F.when(F.col("core") == "AU", F.col("sigma"))).alias("sigma_au"))
            .orderBy("component"))


def reconstruction_error_curve(s: DataFrame, cores: tuple[str, ...] = CORES) -> DataFrame:
    """Frobenius error of the best rank-k approximation, k = 0..r, per core.

    The error is the square root of the tail sum of sigma^2, computed with a
    window per core over at most D components.  A core without components
    (r = 0) has the single row k = 0 with error 0.
    """
    tail = Window.partitionBy("core").orderBy("component").rowsBetween(Window.currentRow,
                                                                        Window.unboundedFollowing)
    rows = s.select("core", (F.col("component") - 1).alias("k"),
                    F.sqrt(F.sum(F.col("sigma") * F.col("sigma")).over(tail)).alias("error"))
    ranks = s.groupBy("core").agg(F.max("component").alias("k"))
    every = s.agg(F.count(F.lit(1)).alias("_n")).select(
        F.explode(F.array(*[F.lit(c) for c in cores])).alias("core"))
    last = (every.join(ranks, "core", "left")
            .select("core", F.coalesce("k", F.lit(0)).alias("k"), F.lit(0.0).alias("error")))
    return rows.unionByName(last).select("core", F.col("k").cast("int").alias("k"), "error")


def component_weights(u: DataFrame, spine: DataFrame, k: int = 6,
                      cores: tuple[str, ...] = CORES) -> DataFrame:
    """The first ``k`` left singular vectors as daily series ``u1..uk`` (NULL past the rank).

    ``u`` is the compact U of :func:`factors`; the pivot runs on it and the
    result is spread to every day of the spine.
    """
    names = [f"u{i}" for i in range(1, k + 1)]
    wide = (u.where(F.col("component") <= k).groupBy("core", "day_idx")
            .agg(*[F.max(F.when(F.col("component") == i, F.col("weight"))).alias(f"u{i}")
                   for i in range(1, k + 1)]))
    return spread_to_days(wide, spine, names, cores).select("core", "date", *names)


def low_rank_reconstruction(u: DataFrame, s: DataFrame, v: DataFrame, columns: DataFrame,
                            spine: DataFrame, k: int = 6, cores: tuple[str, ...] = CORES) -> DataFrame:
    """Best rank-min(k, r) approximation of each core's X as dense cells.

    Each day carries ``w1..wk`` = sigma * u (pivoted on the compact U and
    spread to the calendar: T rows per core); each pruned column carries
    ``v1..vk`` (0 where the core has no loading).  A cell is the plain sum
    ``w1*v1 + ... + wk*vk``, so the dense output stays in generated code.
    The days, which the calendar bounds, are broadcast; the columns are
    spread over all tasks, and no dense row is shuffled.
    """
    width = max(k, 1)
    ws = [f"_w{i}" for i in range(1, width + 1)]
    vs = [f"_v{i}" for i in range(1, width + 1)]
    scaled = u.where(F.col("component") <= k).join(F.broadcast(s), ["core", "component"])
    per_day = scaled.groupBy("core", "day_idx").agg(*[
        F.max(F.when(F.col("component") == i, F.col("sigma") * F.col("weight"))).alias(ws[i - 1])
        for i in range(1, width + 1)])
    n = int(u.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = (spread_to_days(per_day, spine, ws, cores)
            .select("core", "date", *[F.coalesce(w, F.lit(0.0)).alias(w) for w in ws]))
    loadings = v.where(F.col("component") <= k).groupBy("core", "col_idx").agg(*[
        F.max(F.when(F.col("component") == i, F.col("loading"))).alias(vs[i - 1]) for i in range(1, width + 1)])
    cols = (_core_columns(columns, cores).join(loadings, ["core", "col_idx"], "left")
            .select("core", "col_idx", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in vs]))
    joined = cols.repartition(n, "col_idx").join(F.broadcast(days), "core")
    value = F.lit(0.0)
    for w, c in zip(ws, vs):
        value = value + F.col(w) * F.col(c)
    return joined.select("core", "date", "col_idx", value.alias("value"))


def basis_networks(v: DataFrame, nodes: DataFrame, k: int = 6) -> DataFrame:
    """The first ``k`` right singular vectors as networks: one loading per pair of accounts.

    ``v`` has the node ids of every column, ``nodes`` the address of every id.
    """
    small = fits_broadcast(nodes)
    named = v.where(F.col("component") <= k)
    for end in ("from", "to"):
        accounts = nodes.select(F.col("idx").alias(f"{end}_id"), F.col("address").alias(f"{end}_account"))
        named = named.join(F.broadcast(accounts) if small else accounts, f"{end}_id")
    return named.select("core", "component", "from_account", "to_account", "loading")
