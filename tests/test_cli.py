"""The command line lists every job and converts parameters."""

from __future__ import annotations

from noiselab import __main__ as cli
from noiselab import jobs
from noiselab.sources import store


def test_every_job_is_offered():
    names = cli.job_names()
    assert "station_noise" in names and "refresh_dashboard_tables" in names and "streaming_ingest_feed" in names
    assert all(callable(getattr(jobs, n)) for n in names)


def test_parameter_values_are_typed():
    assert cli._value("20") == 20 and cli._value("0.5") == 0.5 and cli._value("2025-03-01") == "2025-03-01"


def test_writing_jobs_get_the_output_folder(spark, root_sf001, tmp_path):
    cli.main(["refresh_dashboard_tables", root_sf001, "--out", str(tmp_path)])
    assert store.read_current(spark, f"{tmp_path}/station_noise").count() == jobs.station_noise(spark, root_sf001).count()


def test_other_results_are_published_at_the_output_folder(spark, root_sf001, tmp_path):
    cli.main(["station_noise", root_sf001, "--out", str(tmp_path)])
    assert store.read_current(spark, str(tmp_path)).count() == jobs.station_noise(spark, root_sf001).count()
