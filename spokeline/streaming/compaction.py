"""Merge the small files of the landed status table while its stream goes on.

The stream lands each micro-batch in a folder of its own and never touches
older ones. A merge copies a date's batches up to the last one that the stream
has committed into a new folder beside the table, whose name says how far it
reaches. Readers take a date's newest finished merge and the committed batches
after it. So stream, merges and readers need no lock: a merge that stops
halfway is never seen, and a batch that lands meanwhile stays.
"""

from __future__ import annotations

import os
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline import schemas as S
from spokeline.sources.sinks import TARGET_FILE_BYTES
from spokeline.streaming import ingest


def matching_files(spark: SparkSession, pattern: str) -> dict[str, int]:
    """The paths that match a pattern, through the Hadoop file system, with their sizes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or ()
    return {status.getPath().toString(): int(status.getLen()) for status in found}


def number_of(path: str) -> int:
    return int(os.path.basename(path).partition("=")[2])


class LandedStatus:
    """The landed status table below a working folder, as its stream, its merges and its readers see it."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.table, self.checkpoint = ingest.landing_paths(work_dir, "status")
        self.merged = f"{self.table}-merged"
        self.made: set[str] = set()
        self.replaced: dict[str, float] = {}

    def start(self, records: DataFrame, until_caught_up: bool = True):
        """Start landing records, from the checkpoint if there is one; returns the running stream."""
        land = ingest.landing_batch_writer(self.table)

        def write(batch: DataFrame, batch_id: int) -> None:
            land(batch, batch_id)
            self.made.update(matching_files(self.spark, f"{self.table}/batch_run_date=*/batch_id={batch_id}"))

        return (ingest.status_landing_rows(records).writeStream.outputMode("append").option("checkpointLocation", self.checkpoint)
                .trigger(**ingest.trigger_options(until_caught_up)).foreachBatch(write).start())

    def live_folders(self) -> dict[str, list[str]]:
        """The folders that hold each date's rows once: its newest finished merge and the committed batches after it."""
        live, reach = defaultdict(list), {}
        # Named by the last batch within and the time, so the newest one comes last.
        for done in sorted(matching_files(self.spark, f"{self.merged}/batch_run_date=*/merge=*/_SUCCESS")):
            folder = os.path.dirname(done)
            day = os.path.basename(os.path.dirname(folder))
            live[day], reach[day] = [folder], int(os.path.basename(folder)[len("merge="):].partition("-")[0])
        committed = max((int(n) for p in matching_files(self.spark, f"{self.checkpoint}/commits/*")
                         if (n := os.path.basename(p)).isdigit()), default=-1)
        for folder in matching_files(self.spark, f"{self.table}/batch_run_date=*/batch_id=*"):
            day = os.path.basename(os.path.dirname(folder))
            if reach.get(day, -1) < number_of(folder) <= committed:
                live[day].append(folder)
        return dict(live)

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """Every landed row exactly once, as of now; or the rows of some of the live folders."""
        folders = sum(self.live_folders().values(), []) if folders is None else folders
        rows = self.spark.createDataFrame([], S.LANDED_STATUS)
        for base in (self.table, self.merged):
            if inside := [f for f in folders if f"/{os.path.basename(base)}/" in f]:
                part = self.spark.read.schema(S.LANDED_STATUS).option("basePath", base).parquet(*inside)
                rows = rows.unionByName(part.select(*S.LANDED_STATUS_COLUMNS))
        return rows

    def files(self, folders: list[str]) -> list[int]:
        """The sizes of the data files in some folders."""
        return [size for f in folders for size in matching_files(self.spark, f"{f}/part-*").values()]

    def merge(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Merge each date that has more files than its size asks for; returns the number of dates merged."""
        done = 0
        for day, folders in self.live_folders().items():
            sizes = self.files(folders)
            batches = [number_of(f) for f in folders if "/batch_id=" in f]
            reach = max(batches, default=-1)
            if len(sizes) <= 1 + sum(sizes) // (target_bytes // 2) or reach < 0 and batches:
                continue
            if not batches:  # a merge that came out smaller than expected is split less
                reach = int(os.path.basename(folders[0])[len("merge="):].partition("-")[0])
            path = f"{self.merged}/{day}/merge={reach:012}-{time.time_ns()}"
            (self.read(folders).drop("batch_run_date").repartition(max(1, sum(sizes) // target_bytes))
             .write.parquet(path))
            self.made.add(path)
            self.replaced |= dict.fromkeys(folders, time.time())
            done += 1
        return done

    def remove_replaced(self, after_seconds: float = 3600) -> int:
        """Delete folders that a merge replaced so long ago that no reader needs them; returns their number.

        Only folders that this object wrote are deleted. Those of earlier runs
        are left to whoever keeps the storage.
        """
        names = {f.partition(self.table)[2]: f for f in self.made}
        due = [f for f, since in self.replaced.items() if time.time() - since >= after_seconds and f.partition(self.table)[2] in names]
        for folder in due:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            del self.replaced[folder]
        return len(due)

    def layout(self) -> DataFrame:
        """Per date: its rows and windows, and the number and total size of the files that hold them."""
        live = self.live_folders()
        sizes = [(day.partition("=")[2], len(s := self.files(folders)), sum(s)) for day, folders in live.items()]
        files = self.spark.createDataFrame(sizes, "day string, files bigint, bytes bigint")
        rows = self.read(sum(live.values(), [])).groupBy("batch_run_date").agg(
            F.count("*").alias("rows"), F.count_distinct("window_start").alias("windows"))
        return rows.join(files, F.col("batch_run_date") == F.to_date("day")).select("batch_run_date", "rows", "windows", "files", "bytes")
