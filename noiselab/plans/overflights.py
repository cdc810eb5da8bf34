"""Single overflights, joined from the events that one aircraft causes at successive stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noiselab.functions import from_epoch
from noiselab.operators.cleaning import aircraft_events
from noiselab.plans.quality import distinct_events
from noiselab.schemas import OVERFLIGHT_GAP


def overflights(events: DataFrame, gap: int = OVERFLIGHT_GAP) -> DataFrame:
    """One row per overflight: its time span, events, stations, highest level and loudest station.

    An aircraft's event belongs to the same overflight as its previous one when at
    most ``gap`` seconds lie between them. Repeated event rows count once. The
    loudest station is that of the highest level among events with both known,
    ties to the smallest name.
    """
    passes = aircraft_events(events).where(F.col("time").isNotNull() & F.col("hex_s").isNotNull())
    distinct = distinct_events(passes)
    # Times are whole seconds, so half a second more than the gap decides events exactly one gap apart.
    flight = F.session_window(from_epoch("time"), f"{gap * 1000 + 500} milliseconds")
    heard = F.when(F.col("SEL_dB").isNotNull() & F.col("location_long").isNotNull(),
                   F.struct((-F.col("SEL_dB")).alias("level"), "location_long"))
    return distinct.groupBy("hex_s", flight).agg(
        from_epoch(F.min("time")).alias("start_time"), from_epoch(F.max("time")).alias("end_time"),
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("location_long")).cast("long").alias("stations"),
        F.max("SEL_dB").alias("max_sel_db"), F.min(heard)["location_long"].alias("loudest_station"),
    ).drop("session_window")
