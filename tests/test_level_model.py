"""The aircraft level model against a dense least-squares solution, and the overflights against known ones."""

from __future__ import annotations

import numpy as np

from conftest import folder
from noiselab import jobs
from noiselab.plans import dashboard as dash
from noiselab.plans import overflights as fly
from noiselab.schemas import FEED_FIELD_NAMES, NOISE_EVENTS


def test_level_model_matches_dense_least_squares(spark):
    rows = jobs.dashboard_base(spark, folder("sf0.01"), "2025-01-01", "2025-04-01").toPandas()
    aircraft = rows["type"] + " (" + rows["icao_type"] + ")"
    names = sorted(aircraft.unique())
    own = (aircraft.to_numpy()[:, None] == np.array(names)[None, :]).astype(float)
    x = rows[["altitude", "distance"]].to_numpy()
    # Regressors centred on the overall means, so that an own level is the adjusted level.
    fit = np.linalg.lstsq(np.hstack([own, x - x.mean(axis=0)]), rows["SEL_dB"].to_numpy(), rcond=None)[0]
    expected = {n: fit[i] for i, n in enumerate(names) if own[:, i].sum() >= 10}
    got = jobs.aircraft_level_model(spark, folder("sf0.01")).collect()
    assert {r.aircraft for r in got} == set(expected)
    assert all(abs(r.adjusted_sel_db - expected[r.aircraft]) < 1e-6 for r in got)
    assert [r.aircraft for r in sorted(got, key=lambda r: r["rank"])] == sorted(expected, key=expected.get)


def test_level_model_is_null_when_altitude_is_constant_per_aircraft(spark):
    rows = spark.createDataFrame([(t, "C1", 500.1 + ord(t), float(i), 60.0 + i) for t in "AB" for i in range(15)],
                                 "type string, icao_type string, altitude double, distance double, SEL_dB double")
    got = dash.aircraft_level_model(rows.repartition(4)).collect()
    assert len(got) == 2
    assert all(r.adjusted_sel_db is None and r["rank"] is None and r.mean_sel_db == 67.0 for r in got)


def test_overflights_end_after_the_gap(spark):
    def event(time, station, level, hex_s="abc123", label=21):
        known = {"time": time, "location_long": station, "SEL_dB": level, "hex_s": hex_s, "label": label}
        return tuple(known.get(c) for c in FEED_FIELD_NAMES) + (None,)

    day = 1740787200
    events = [event(day - 300, "B", 70.0), event(day - 300, "B", 70.0), event(day + 300, "A", 70.0),
              event(day + 901, None, 90.0), event(day + 950, "C", None), event(day + 950, "C", 1.0, label=99),
              event(day, "A", 50.0, hex_s=None), event(None, "A", 50.0)]
    got = fly.overflights(spark.createDataFrame(events, NOISE_EVENTS)).orderBy("start_time").collect()
    assert [(r.start_time.timestamp() - day, r.end_time.timestamp() - day, r.events, r.stations, r.max_sel_db,
             r.loudest_station) for r in got] == [(-300, 300, 2, 2, 70.0, "A"), (901, 950, 2, 1, 90.0, None)]
