"""Daily price and its relation to the principal components.

The price series has one row per calendar day, so every price table here is
bounded by the snapshot period and broadcast into the joins with U.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.parsing import epoch_seconds_to_date
from flowscope.operators.common import attach_one_row
from flowscope.operators.matrix import CORES
from flowscope.operators.spectral import spread_to_days


def daily_price(candles: DataFrame, start: dt.date | str | None = None,
                end: dt.date | str | None = None) -> DataFrame:
    """Mean high, mean low and their midpoint per UTC day, within inclusive dates.

    Every candle counts, repeated ones included.
    """
    c = candles.select(epoch_seconds_to_date("date").alias("date"), "high", "low")
    if start is not None:
        c = c.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        c = c.where(F.col("date") <= F.lit(end).cast("date"))
    return (c.groupBy("date").agg(F.avg("high").alias("high"), F.avg("low").alias("low"))
            .select("date", "high", "low", ((F.col("high") + F.col("low")) / 2).alias("average")))


def transfer_prices(transfers: DataFrame, candles: DataFrame) -> DataFrame:
    """Value each of ``transfers`` at the midpoint of the latest candle that is not after it.

    Each day gets its own candles and the last one before it, so the right one
    is found among a few after a join on the day, also behind gaps.  Transfers
    after the last day with candles look there.  Adds ``candle_time``,
    ``price`` and ``worth``, null before the first candle; repeated candles
    change nothing.
    """
    time = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, date)")
    points = candles.select(time.cast("date").alias("day"), F.struct(
        time.alias("candle_time"), ((F.col("high") + F.col("low")) / 2).alias("price")).alias("candle")).distinct()
    by_day = points.groupBy("day").agg(F.array_sort(F.collect_list("candle")).alias("candles"))
    days = points.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row per day, so one task can carry the last candle on.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = days.join(by_day, "day", "left").select("day", F.concat(
        F.array(F.last(F.element_at("candles", -1), ignorenulls=True).over(earlier)),
        F.coalesce("candles", F.array().cast(by_day.schema["candles"].dataType))).alias("candles"))
    end = points.agg(F.max("day")).first()[0]
    day = F.least(F.col("ts").cast("date"), F.lit(end).cast("date"))
    latest = F.array_max(F.filter("candles", lambda c: c["candle_time"] <= F.col("ts")))
    return (transfers.withColumn("day", day).join(F.broadcast(known), "day", "left").withColumn("latest", latest)
            .select(*transfers.columns, "latest.candle_time", "latest.price",
                    (F.col("value") * F.col("latest.price")).alias("worth")))


def weights_vs_price(weights: DataFrame, price: DataFrame, scale: float = 100.0) -> DataFrame:
    """Component weight series beside ``average / scale`` on days that have a price."""
    p = price.select("date", (F.col("average") / F.lit(float(scale))).alias("price"))
    return weights.join(F.broadcast(p), "date").select(*weights.columns, "price")


def align_price(spine: DataFrame, price: DataFrame, fill: float = 1.0) -> DataFrame:
    """A price for every day of the spine; days without candles get ``fill``."""
    return (spine.join(F.broadcast(price.select("date", "average")), "date", "left")
            .select("day_idx", "date", F.coalesce("average", F.lit(float(fill))).alias("price")))


def demean_price(aligned: DataFrame) -> DataFrame:
    """Aligned price minus its mean over all days."""
    mean = aligned.agg(F.avg("price").alias("_mean"))
    return (attach_one_row(aligned, mean)
            .select("date", "price", (F.col("price") - F.col("_mean")).alias("demeaned")))


def price_projection(u: DataFrame, aligned: DataFrame) -> DataFrame:
    """Per core and component: ``coef = sum_t price(t) * U[t, component]``.

    ``u`` is the compact U (rows for days with edges plus one shared row for
    all empty days), so the sum is taken as the explicit days' terms plus
    the shared value times the price summed over that core's empty days.
    """
    price = F.broadcast(aligned.select("day_idx", "price"))
    explicit = u.where(F.col("day_idx") >= 0)
    active_sum = (explicit.select("core", "day_idx").distinct().join(price, "day_idx")
                  .groupBy("core").agg(F.sum("price").alias("_active")))
    total = aligned.agg(F.sum("price").alias("_total"))
    empty_sum = attach_one_row(active_sum, total).select(
        "core", (F.col("_total") - F.col("_active")).alias("_empty"))
    direct = (explicit.join(price, "day_idx").groupBy("core", "component")
              .agg(F.sum(F.col("price") * F.col("weight")).alias("_direct")))
    shared = (u.where(F.col("day_idx") < 0).join(F.broadcast(empty_sum), "core")
              .select("core", "component", (F.col("weight") * F.col("_empty")).alias("_shared")))
    return (direct.join(shared, ["core", "component"], "full")
            .select("core", "component",
                    (F.coalesce("_direct", F.lit(0.0)) + F.coalesce("_shared", F.lit(0.0))).alias("coef")))


def rank_components(coefs: DataFrame, by: str = "abs") -> DataFrame:
    """Rank each core's components by ``|coef|`` (or signed ``coef``) descending, ties by component."""
    if by not in ("abs", "signed"):
        raise ValueError("by must be 'abs' or 'signed'")
    key = F.abs("coef") if by == "abs" else F.col("coef")
    w = Window.partitionBy("core").orderBy(key.desc(), F.col("component").asc())
    return coefs.select("core", "component", "coef", F.row_number().over(w).alias("rank"))


def _fit(u: DataFrame, chosen: DataFrame, aligned: DataFrame, spine: DataFrame,
         cores: tuple[str, ...] = CORES) -> DataFrame:
    """``mean(p) + sum over chosen components of coef * U[t, component]`` per core and day.

    The sum is linear in U, so it is taken on the compact U (one row per
    active day plus one shared row for all empty days) and then spread to
    every day of the spine.
    """
    mean = aligned.agg(F.avg("price").alias("_mean"))
    terms = (u.join(F.broadcast(chosen.select("core", "component", "coef")), ["core", "component"])
             .groupBy("core", "day_idx").agg(F.sum(F.col("coef") * F.col("weight")).alias("_sum")))
    fit = spread_to_days(terms, spine, ["_sum"], cores)
    return (attach_one_row(fit, mean)
            .select("core", "date", (F.col("_mean") + F.coalesce("_sum", F.lit(0.0))).alias("fit")))


def price_fit_svd_order(u: DataFrame, coefs: DataFrame, aligned: DataFrame, spine: DataFrame,
                        k: int = 4, cores: tuple[str, ...] = CORES) -> DataFrame:
    """Price estimate from the first ``k`` components in singular-value order."""
    return _fit(u, coefs.where(F.col("component") <= k), aligned, spine, cores)


def price_fit_ranked(u: DataFrame, ranked: DataFrame, aligned: DataFrame, spine: DataFrame,
                     k: int = 4, cores: tuple[str, ...] = CORES) -> DataFrame:
    """Price estimate from the ``k`` components that project most strongly onto price."""
    return _fit(u, ranked.where(F.col("rank") <= k), aligned, spine, cores)


def price_fit_report(svd_fit: DataFrame, ranked_fit: DataFrame, aligned: DataFrame,
                     before: dt.date | str | None = None) -> DataFrame:
    """Date, price, demeaned price and four fits (two cores x two orders).

    The date cutoff (strictly before ``before``) applies after fitting.
    """
    fits = (svd_fit.select("core", "date", F.lit("svd").alias("order"), "fit")
            .unionByName(ranked_fit.select("core", "date", F.lit("ranked").alias("order"), "fit")))

    def pick(core: str, order: str):
        return F.max(F.when((F.col("core") == core) & (F.col("order") == order), F.col("fit")))

    wide = fits.groupBy("date").agg(pick("LT", "svd").alias("fit_lt_svd"),
                                    pick("LT", "ranked").alias("fit_lt_ranked"),
                                    pick("AU", "svd").alias("fit_au_svd"),
                                    pick("AU", "ranked").alias("fit_au_ranked"))
    report = (demean_price(aligned).join(wide, "date", "left")
              .select("date", "price", "demeaned", "fit_lt_svd", "fit_lt_ranked", "fit_au_svd",
                      "fit_au_ranked"))
    if before is not None:
        report = report.where(F.col("date") < F.lit(before).cast("date"))
    return report


def price_fit_as_written(u: DataFrame, coefs: DataFrame, aligned: DataFrame, spine: DataFrame,
                         k: int = 4, order: str = "svd", reference_core: str = "LT",
                         cores: tuple[str, ...] = CORES) -> DataFrame:
    """A literal variant of the price fit, kept for side-by-side comparison.

    Components are ordered by signed coefficient (``o``), every core uses
    the coefficients of ``reference_core`` (``c``), and the demeaned target
    itself is the starting point, so a close fit is no evidence of
    prediction:

    * ``order="svd"``:    ``p(t) - mean(p) + sum_i c[i]   * U[t, o_i]``
    * ``order="ranked"``: ``p(t) - mean(p) + sum_i c[o_i] * U[t, i]``

    for i = 1..k.  Unlike :func:`price_fit_svd_order` the result depends on
    the component signs.
    """
    if order not in ("svd", "ranked"):
        raise ValueError("order must be 'svd' or 'ranked'")
    signed = rank_components(coefs, by="signed").where(F.col("rank") <= k)
    ref = coefs.where(F.col("core") == reference_core).select(F.col("component").alias("_ref_component"),
                                                              F.col("coef").alias("_ref_coef"))
    if order == "svd":
        chosen = signed.join(F.broadcast(ref), F.col("rank") == F.col("_ref_component")).select(
            "core", "component", F.col("_ref_coef").alias("coef"))
    else:
        chosen = signed.join(F.broadcast(ref), F.col("component") == F.col("_ref_component")).select(
            "core", F.col("rank").alias("component"), F.col("_ref_coef").alias("coef"))
    terms = (u.join(F.broadcast(chosen), ["core", "component"])
             .groupBy("core", "day_idx").agg(F.sum(F.col("coef") * F.col("weight")).alias("_sum")))
    mean = aligned.agg(F.avg("price").alias("_mean"))
    fit = (spread_to_days(terms, spine, ["_sum"], cores)
           .join(F.broadcast(aligned.select("day_idx", "price")), "day_idx"))
    return (attach_one_row(fit, mean)
            .select("core", "date", (F.col("price") - F.col("_mean") + F.coalesce("_sum", F.lit(0.0))).alias("fit")))
