"""Landed-table extracts, compaction and station reports."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from spokeline.plans import landed as jobs
from tests.oracle import assert_same

CASES = [
    ("info_daily_extract", jobs.info_daily_extract, jobs.EXTRACT_INFO_SQL),
    ("status_daily_extract", jobs.status_daily_extract, jobs.EXTRACT_STATUS_SQL),
    ("latest_station_state", jobs.latest_station_state, jobs.LATEST_STATION_STATE_SQL),
    ("station_map", jobs.station_map, jobs.STATION_MAP_SQL),
    ("ebike_distribution", jobs.ebike_distribution, jobs.EBIKE_DISTRIBUTION_SQL),
    ("availability_by_region_rollup", jobs.availability_by_region_rollup,
     jobs.AVAILABILITY_BY_REGION_ROLLUP_SQL),
    ("supply_vs_demand", jobs.supply_vs_demand, jobs.SUPPLY_VS_DEMAND_SQL),
    ("station_empty_full_time", jobs.station_empty_full_time, jobs.STATION_EMPTY_FULL_TIME_SQL),
    ("station_outage_episodes", jobs.station_outage_episodes, jobs.STATION_OUTAGE_EPISODES_SQL),
    ("stale_station_reports", jobs.stale_station_reports, jobs.STALE_STATION_REPORTS_SQL),
    ("station_info_changes", jobs.station_info_changes, jobs.STATION_INFO_CHANGES_SQL),
]


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), folder, sql)


def test_compaction_keeps_every_row(spark, folder):
    before = spark.read.parquet(os.path.join(folder, "status_history.parquet"))
    after = jobs.landed_compaction(spark, folder)
    assert after.columns == before.columns
    assert Counter(tuple(r) for r in after.collect()) == Counter(tuple(r) for r in before.collect())


def test_trip_preview_is_a_sub_multiset(spark, folder):
    raw = Counter(tuple(r) for r in spark.read.parquet(os.path.join(folder, "trip_records.parquet")).collect())
    got = Counter(tuple(r) for r in jobs.trip_preview(spark, folder).collect())
    assert sum(got.values()) == min(10, sum(raw.values()))
    assert not got - raw


def test_status_extract_replaces_only_its_date(spark, sf001):
    from spokeline import schemas as S
    from spokeline.sources import sinks
    status = spark.read.parquet(os.path.join(sf001, "status_history.parquet"))
    days = [r[0] for r in status.select("batch_run_date").distinct().orderBy("batch_run_date").collect()]
    cols = jobs.STATUS_EXTRACT_COLUMNS
    schema = S.T.StructType([f for f in S.LANDED_STATUS.fields if f.name != "legacy_id"])
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "extract-replace-test")
    sinks.ensure_table(spark, "extract_replace_test", schema, path, partition_by="batch_run_date")
    sinks.overwrite_by_position(status.where(status.batch_run_date.isin(days[:2])).select(*cols),
                                "extract_replace_test", only_present_partitions=True)
    sinks.overwrite_by_position(jobs.extract_day(status, str(days[1]), cols), "extract_replace_test",
                                only_present_partitions=True)
    table = spark.table("extract_replace_test")
    assert table.where(table.batch_run_date == days[0]).count() == status.where(status.batch_run_date == days[0]).count()
    assert table.where(table.batch_run_date == days[1]).count() == status.where(status.batch_run_date == days[1]).count()


def test_compact_chosen_dates_in_place(spark, sf001):
    from spokeline.config import new_work_dir
    from spokeline.sources import sinks
    status = spark.read.parquet(os.path.join(sf001, "status_history.parquet"))
    work = new_work_dir(spark, "compact-dates")
    status.repartition(7).write.partitionBy("batch_run_date").parquet(os.path.join(work, "landed"))
    name = "landed_" + os.path.basename(work).replace("-", "_")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{os.path.join(work, 'landed')}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    days = sorted(str(r[0]) for r in status.select("batch_run_date").distinct().collect())
    before = Counter(tuple(r) for r in spark.table(name).collect())
    sinks.compact_dates(spark, name, "batch_run_date", days[:2], os.path.join(work, "compacted"))
    after = Counter(tuple(r) for r in spark.table(name).collect())
    assert after == before
    located = spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (batch_run_date='{days[0]}')") \
        .where("col_name = 'Location'").first()["data_type"]
    assert "compacted" in located
    files = [f for f in os.listdir(os.path.join(work, "compacted", f"batch_run_date={days[0]}"))
             if f.endswith(".parquet")]
    assert len(files) == 1


def test_compacted_files_have_no_slivers(spark, sf001):
    from pyspark.sql import functions as F

    from spokeline.config import new_work_dir
    from spokeline.sources import sinks
    status = spark.read.parquet(os.path.join(sf001, "status_history.parquet"))
    undated = status.limit(50).withColumn("batch_run_date", F.lit(None).cast("date"))
    target = new_work_dir(spark, "compact-files")
    planned = sinks.compact_partitioned(spark, status.union(undated), 1_000_000, target, "batch_run_date", 50_000)
    written = spark.read.parquet(target)
    sizes = written.where("batch_run_date IS NOT NULL").groupBy(F.input_file_name()).count()
    average = status.count() / sizes.count()
    assert written.count() == status.count() + 50
    assert len(written.inputFiles()) == planned > 10
    assert sizes.agg(F.min("count")).first()[0] > average / 3


@pytest.mark.parametrize("job", [jobs.station_outage_episodes, jobs.stale_station_reports])
def test_elapsed_times_ignore_the_session_zone(spark, sf0001, job):
    from spokeline.config import session_setting
    want = Counter(tuple(r) for r in job(spark, sf0001).collect())
    with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        assert Counter(tuple(r) for r in job(spark, sf0001).collect()) == want
