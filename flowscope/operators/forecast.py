"""Price forecasts from the daily structure of the peer network."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.graph import most_active_members
from flowscope.operators.spectral import gram_matrix
from flowscope.sources.stage import Workspace

# Directions weaker than this share of the strongest one are noise.
MIN_STRENGTH = 1e-6


def fit_scores(gram: np.ndarray, train: np.ndarray, price: np.ndarray, k: int) -> np.ndarray:
    """Forecast every day's price from its scores on the first ``k`` principal components of the training days.

    ``gram`` is P P^T of the daily shares P.  Centring P by the means of the
    training days and projecting it on their right singular vectors needs no
    more than that.  Only training prices are read.
    """
    if not train.any():
        return np.full(len(price), np.nan)
    mean = gram[:, train].mean(axis=1)
    centred = gram - mean[:, None] - mean[None, :] + mean[train].mean()
    values, vectors = np.linalg.eigh(centred[np.ix_(train, train)])
    sigma = np.sqrt(np.clip(values[::-1][:k], 0, None))
    kept = sigma > MIN_STRENGTH * sigma[0] if sigma[0] > 1e-12 else np.zeros(len(sigma), bool)
    scores = centred[:, train] @ vectors[:, ::-1][:, :k][:, kept] / sigma[kept]
    design = np.column_stack([np.ones(len(price)), scores])
    return design @ np.linalg.lstsq(design[train], price[train], rcond=None)[0]


def _forecast_task(k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days = pdf[pdf["j"] < 0].sort_values("i")
        pairs = pdf[pdf["j"] >= 0]
        gram = np.zeros((len(days), len(days)))
        i, j = pairs["i"].to_numpy(), pairs["j"].to_numpy()
        gram[i, j] = gram[j, i] = pairs["g"].to_numpy()
        forecast = fit_scores(gram, ~days["held_out"].to_numpy(dtype=bool), days["g"].to_numpy(), k)
        return pd.DataFrame({"day_idx": days["i"].to_numpy(), "forecast": forecast})
    return run


def price_forecast(edges: DataFrame, price: DataFrame, cutoff: str, workspace: Workspace, k: int = 4,
                   members: int = 1000) -> DataFrame:
    """Fit the price on the network's days before ``cutoff`` and forecast all days.

    The days are those with a price between the first and the last that have
    both a price and edges.  What describes a day is how its edges spread over
    the pairs of the most active senders; senders, pairs, means, components
    and coefficients all come from the days before ``cutoff`` alone.  Returns
    ``date``, ``held_out``, ``price`` and ``forecast`` (null without any day
    to learn from).

    Only one number per pair of days goes into the single task that fits the
    model, so it is bounded by the calendar and not by the ledger.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    priced = price.select("date", F.col("average").alias("price"))
    both = priced.join(edges.select("date").distinct(), "date").agg(F.min("date").alias("_a"), F.max("date").alias("_b"))
    days = workspace.stage(
        priced.join(F.broadcast(both), F.col("date").between(F.col("_a"), F.col("_b")))
        .select("date", "price", (F.col("date") >= F.lit(cutoff).cast("date")).alias("held_out"),
                (F.row_number().over(Window.orderBy("date")) - 1).alias("day_idx")), "forecast_days")
    calendar = F.broadcast(days.select("date", "day_idx", "held_out"))
    daily = (edges.where("from_account is not null and to_account is not null").join(calendar, "date")
             .groupBy("day_idx", "held_out", "from_account", "to_account").agg(F.count(F.lit(1)).alias("n")))
    senders = most_active_members(
        daily.where("not held_out").groupBy(F.col("from_account").alias("account"))
        .agg(F.sum("n").alias("num_transactions")), members).select("account")
    among = (daily.join(F.broadcast(senders.withColumnRenamed("account", "from_account")), "from_account", "left_semi")
             .join(F.broadcast(senders.withColumnRenamed("account", "to_account")), "to_account", "left_semi"))
    # A pair of members that never met before the cutoff says nothing about the training days.
    pair = Window.partitionBy("from_account", "to_account")
    known = among.withColumn("_known", F.bool_or(~F.col("held_out")).over(pair)).where("_known")
    totals = known.groupBy("day_idx").agg(F.sum("n").alias("_total"))
    cells = workspace.stage(known.join(F.broadcast(totals), "day_idx").select(
        F.lit("all").alias("core"), F.struct("from_account", "to_account").alias("col_idx"), "day_idx",
        (F.col("n") / F.col("_total")).alias("value")), "forecast_cells")
    no_pair = F.lit(-1).alias("j")
    rows = gram_matrix(cells).select("core", "i", "j", "g", F.lit(False).alias("held_out")).unionByName(
        days.select(F.lit("all").alias("core"), F.col("day_idx").alias("i"), no_pair, F.col("price").alias("g"), "held_out"))
    fitted = rows.groupBy("core").applyInPandas(_forecast_task(k), "day_idx int, forecast double")
    return days.join(fitted, "day_idx").select(
        "date", "held_out", "price", F.when(~F.isnan("forecast"), F.col("forecast")).alias("forecast"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Root mean squared error of the training days and of the held-out days."""
    return forecast.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("num_days"),
        F.sqrt(F.avg(F.pow(F.col("forecast") - F.col("price"), 2))).alias("rmse"))
