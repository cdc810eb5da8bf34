"""Run one job from the command line.

    python -m noiselab station_noise s3://bucket/noise --out s3://bucket/results/station_noise
    python -m noiselab aircraft_ranking /data/noise --param start=2025-03-01 --param min_count=20 --show 20

With ``--out`` the result is published as a new version of the table at that
folder; jobs that write tables of their own put them there and their result is
shown. Without it, the first rows are shown. Parameters are passed to the job
as keyword arguments; whole numbers and decimals are converted, anything else
stays text. On a cluster, submit a two-line script that calls
``noiselab.__main__.main()`` with ``spark-submit --py-files noiselab.zip``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from noiselab import jobs
from noiselab.sources import store


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="noiselab", description="Run one noiselab job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the stored tables (<root>/<table>.parquet)")
    parser.add_argument("--out", help="folder for the result, or for the tables that the job writes")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no --out is given")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (SparkSession.builder.appName(f"noiselab-{args.job}")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    job = getattr(jobs, args.job)
    options = {k: _value(v) for k, v in params.items()}
    writes = "out" in inspect.signature(job).parameters
    if writes and args.out:
        options["out"] = args.out
    result = job(spark, args.root, **options)
    if args.out and not writes:
        print(store.write_version(result, args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
