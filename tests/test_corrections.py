"""Cases with known answers where rounding, caching or one bad element could spoil a result."""

import json
import shutil

from pyspark.sql import functions as F

from noiselab import jobs
from noiselab.operators import stats
from noiselab.schemas import FEED_FIELDS
from noiselab.sources import feed


def test_constant_altitude_has_no_slope_however_rows_are_split(spark):
    rows = spark.range(0, 60, 1, 4).select(F.lit(500.0).alias("x"), (F.col("id") % 7 + 60.1).alias("y"))
    fit = stats.linear_fit(rows, "x", "y", r2=True).first()
    assert (fit.slope, fit.intercept, fit.r2, fit.n) == (None, None, None, 60)
    assert rows.agg(stats.pearson("x", "y").alias("r")).first().r is None
    fits = stats.bootstrap_fits(rows, "x", "y", 20)
    assert fits.where("slope IS NOT NULL").count() == 0


def test_one_malformed_row_leaves_the_others_of_its_envelope(spark):
    names = [n for n, _ in FEED_FIELDS]
    good = [100 if n == "time" else None for n in names]
    body = json.dumps({"metadata": {"headers": names}, "rows": [good, "not a row", None, {"a": 1}, good[:-1], good]})
    responses = spark.createDataFrame([(1, "a", 0, 3600, None, 200, body)],
                                      "response_id long, area string, window_start long, window_end long, "
                                      "fetched_at timestamp, http_status int, body string")
    assert sorted(r.row_index for r in feed.decode_feed_responses(responses).collect()) == [0, 5]
    rejected = {r.row_index: r.reason for r in feed.quarantine_feed_responses(responses).collect()}
    assert rejected == dict.fromkeys((1, 2, 3, 4), "bad_arity")


def test_seat_ranking_sees_events_that_landed_after_an_earlier_call(spark, root_sf001, tmp_path):
    events = spark.read.parquet(f"{root_sf001}/noise_events.parquet")
    shutil.copy(f"{root_sf001}/fleet_register.parquet", tmp_path / "fleet_register.parquet")
    path = str(tmp_path / "noise_events.parquet")
    events.write.parquet(path)
    before = jobs.quietest_per_seat(spark, str(tmp_path)).collect()
    events.withColumn("SEL_dB", F.col("SEL_dB") + 30).write.mode("append").parquet(path)
    assert jobs.quietest_per_seat(spark, str(tmp_path)).collect() != before
