"""The command line runs the nightly build and the trip load."""

from __future__ import annotations

import os

from spokeline.__main__ import main
from spokeline.config import new_work_dir
from spokeline.sources.sinks import read_newest, replace_table


def test_nightly_run_again_leaves_one_copy_of_each_table(spark, sf0001):
    out = new_work_dir(spark, "cli-nightly")
    sizes = []
    for _ in range(2):
        main(["nightly", sf0001, out])
        sizes.append([read_newest(spark, os.path.join(out, name)).count()
                      for name in ("check_report", "station_dimension", "trip_facts")])
    assert sizes[0] == sizes[1] and sizes[0][0] == 21 and min(sizes[0]) > 0
    assert spark.read.parquet(os.path.join(out, "plan_history")).count() > 0


def test_unfinished_version_is_not_read(spark):
    target = new_work_dir(spark, "versions")
    replace_table(spark.range(3), target)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version=9")
    assert read_newest(spark, target).count() == 3


def test_load_trips_replaces_the_table(spark, sf0001):
    out = new_work_dir(spark, "cli-load")
    lines = os.path.join(sf0001, "trip_csv_lines.parquet")
    main(["load-trips", lines, out])
    first = spark.read.parquet(out).count()
    main(["load-trips", lines, out])
    assert spark.read.parquet(out).count() == first > 0
