"""Spells of use of bikes, followed live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.sources.stage import Workspace


def bike_sessions(trips: DataFrame, pause_minutes: int = 60) -> DataFrame:
    """Group the trips of a bike into sessions with pauses of at most ``pause_minutes`` between them.

    Works on a table and on a stream.  Exact repeats count once.  Trips
    without a bike or a readable time, and those that end before they start,
    are left out.  Returns ``bike_id``, ``session_start``, ``session_end`` and
    ``num_trips``.
    """
    unknown = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    trips = trips.where((F.col("bike_id") != 0) & (F.col("start_time") != unknown) & (F.col("end_time") != unknown)
                        & (F.col("end_time") >= F.col("start_time"))).dropDuplicates()
    seconds = F.expr("timestampdiff(MICROSECOND, start_time, end_time)") / 1e6 + 60 * pause_minutes
    # A session window ends just before its last moment; a pause of the full length still belongs to it.
    reach = F.make_interval(secs=(seconds + 1e-6).cast("decimal(18,6)"))
    return (trips.groupBy("bike_id", F.session_window("start_time", reach).alias("session"))
            .agg(F.min("start_time").alias("session_start"), F.max("end_time").alias("session_end"),
                 F.count(F.lit(1)).alias("num_trips")).drop("session"))


def follow_sessions(trips: DataFrame, workspace: Workspace, pause_minutes: int = 60) -> DataFrame:
    """Keep the sessions of a stream of ``trips`` up to date, and return them when all present trips are read.

    The state holds every session, as a trip may come with any delay and join
    two of them.  Each batch writes the corrected sessions as a new table in
    ``workspace``.
    """
    latest = []

    def write(sessions: DataFrame, batch: int) -> None:
        latest[:] = [workspace.stage(sessions, f"sessions{batch}")]

    (bike_sessions(trips, pause_minutes).writeStream.outputMode("complete").foreachBatch(write)
     .option("checkpointLocation", workspace.path("sessions-progress")).trigger(availableNow=True).start().awaitTermination())
    return latest[0] if latest else workspace.spark.createDataFrame(
        [], "bike_id int, session_start timestamp_ntz, session_end timestamp_ntz, num_trips long")
