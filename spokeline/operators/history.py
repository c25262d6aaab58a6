"""Type-2 history of pricing plans, keyed by ``plan_id`` and versioned on ``curr_date``.

Rules for one run (an extract, applied at its ``loaded_on`` date, 00:00):

* rows with a null ``plan_id`` are ignored; exact repeats count once; a key
  with several different rows is a conflict and is left untouched;
* a key with no open version opens one at ``curr_date``, but not before the
  key's last ``valid_to``;
* a key whose ``curr_date`` is later than its open version's closes it at
  the new ``curr_date`` and opens the new version from there; the same or
  an earlier ``curr_date`` changes nothing, even if other values differ;
* an open key absent from the extract is closed at the run time.

``merge_snapshot`` applies one run to a stored history. ``snapshot_history``
computes the history of all runs at once, with window functions over each
key's appearances, and equals merging the runs in ``loaded_on`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeline.functions.fares import trip_fare
from spokeline.schemas import PLAN_COLUMNS, PLAN_HISTORY

HISTORY_COLUMNS = PLAN_COLUMNS + ["valid_from", "valid_to"]


def _midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def source_rows(extract: DataFrame) -> DataFrame:
    """Per key of one extract: its row when unambiguous, and a conflict flag.

    Returns ``plan_id``, ``_row`` (struct of the plan columns, null on
    conflict) and ``_conflict``.
    """
    distinct = extract.where(F.col("plan_id").isNotNull()).select(*PLAN_COLUMNS).distinct()
    return (distinct.groupBy("plan_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*PLAN_COLUMNS)).alias("_any"))
            .select("plan_id", F.when(F.col("_n") == 1, F.col("_any")).alias("_row"),
                    (F.col("_n") > 1).alias("_conflict")))


def merge_snapshot(history: DataFrame, extract: DataFrame, run_date: str) -> DataFrame:
    """Apply one extract (run at ``run_date`` 00:00) to a stored history; returns the new history.

    History and extract meet in one full outer join on ``plan_id`` between
    the open versions and the extract's keys; closed versions pass through.
    Rerunning the same extract returns the same history.
    """
    run_ts = F.lit(run_date).cast("date").cast("timestamp_ntz")
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    last_close = closed.groupBy("plan_id").agg(F.max("valid_to").alias("_last_to"))
    src = source_rows(extract)
    o = open_.select("plan_id", F.struct(*HISTORY_COLUMNS).alias("_open"))
    j = (o.join(src, "plan_id", "full").join(last_close, "plan_id", "left"))

    has_open = F.col("_open").isNotNull()
    present = F.col("_row").isNotNull()
    absent = ~present & ~F.coalesce(F.col("_conflict"), F.lit(False))
    newer = present & has_open & (F.col("_row.curr_date") > F.col("_open.curr_date"))
    new_from = _midnight(F.col("_row.curr_date"))

    # The open version as it stands after the run.
    kept_to = (F.when(newer, new_from)
               .when(has_open & absent, run_ts))
    kept = j.where(has_open).select(
        *[F.col(f"_open.{c}").alias(c) for c in PLAN_COLUMNS],
        F.col("_open.valid_from").alias("valid_from"), kept_to.alias("valid_to"))
    # A version opened by the run.
    opened_from = F.when(newer, new_from).otherwise(F.greatest(new_from, F.col("_last_to")))
    opened = j.where(present & (newer | ~has_open)).select(
        *[F.col(f"_row.{c}").alias(c) for c in PLAN_COLUMNS],
        opened_from.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return closed.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(opened)


def empty_history(spark) -> DataFrame:
    """A history with no versions yet."""
    return spark.createDataFrame([], PLAN_HISTORY)


def snapshot_history(plans: DataFrame) -> DataFrame:
    """The history after applying every extract of ``plans`` in ``loaded_on`` order.

    Each key's appearances (one per extract holding it) are ordered by run.
    A key is absent at a run exactly when the next run after one of its
    appearances is earlier than its next appearance, so absences come from
    the run calendar without pairing every key with every run. Absences cut
    a key's appearances into segments; in a segment a version opens at each
    unambiguous row whose ``curr_date`` beats every earlier one in the
    segment; it closes at the next version's ``curr_date``, or at the run
    that ends the segment. Every window is per key over its appearances.
    """
    runs = plans.select("loaded_on").distinct()
    run_order = Window.orderBy("loaded_on")
    next_run = runs.select("loaded_on", F.lead("loaded_on").over(run_order).alias("_next_run"))

    per_run = (source_rows_by_run(plans)
               .join(F.broadcast(next_run), "loaded_on"))
    by_key = Window.partitionBy("plan_id").orderBy("loaded_on")
    upto_prev = by_key.rowsBetween(Window.unboundedPreceding, -1)
    seq = (per_run
           .withColumn("_next_seen", F.lead("loaded_on").over(by_key))
           .withColumn("_gap_after", F.col("_next_run").isNotNull()
                       & (F.col("_next_seen").isNull() | (F.col("_next_run") < F.col("_next_seen"))))
           .withColumn("_segment", F.coalesce(
               F.sum(F.col("_gap_after").cast("int")).over(upto_prev), F.lit(0))))
    in_segment = Window.partitionBy("plan_id", "_segment").orderBy("loaded_on")
    seg_prev = in_segment.rowsBetween(Window.unboundedPreceding, -1)
    seg_all = in_segment.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    present_before = F.coalesce(F.sum(F.col("_row").isNotNull().cast("int")).over(seg_prev), F.lit(0))
    flagged = (seq
               .withColumn("_best_before", F.max("_row.curr_date").over(seg_prev))
               .withColumn("_present_before", present_before)
               .withColumn("_segment_end", F.when(
                   F.last("_gap_after").over(seg_all), F.last("_next_run").over(seg_all))))
    # A null curr_date is never later than anything, as in the one-run merge.
    later = F.coalesce(F.col("_row.curr_date") > F.col("_best_before"), F.lit(False))
    versions = flagged.where(F.col("_row").isNotNull() & ((F.col("_present_before") == 0) | later))

    v_order = Window.partitionBy("plan_id", "_segment").orderBy("loaded_on")
    with_to = (versions
               .withColumn("_next_from", F.lead("_row.curr_date").over(v_order))
               .withColumn("_first", F.row_number().over(v_order) == 1)
               .withColumn("valid_to", F.coalesce(_midnight(F.col("_next_from")),
                                                  _midnight(F.col("_segment_end")))))
    all_prev = Window.partitionBy("plan_id").orderBy("loaded_on").rowsBetween(Window.unboundedPreceding, -1)
    start = _midnight(F.col("_row.curr_date"))
    return (with_to
            .withColumn("_last_to", F.max("valid_to").over(all_prev))
            .withColumn("valid_from", F.when(F.col("_first"), F.greatest(start, F.col("_last_to")))
                        .otherwise(start))
            .select(*[F.col(f"_row.{c}").alias(c) for c in PLAN_COLUMNS], "valid_from", "valid_to"))


def source_rows_by_run(plans: DataFrame) -> DataFrame:
    """``source_rows`` for every extract at once: one row per (run, key)."""
    distinct = plans.where(F.col("plan_id").isNotNull()).select("loaded_on", *PLAN_COLUMNS).distinct()
    return (distinct.groupBy("loaded_on", "plan_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*PLAN_COLUMNS)).alias("_any"))
            .select("loaded_on", "plan_id", F.when(F.col("_n") == 1, F.col("_any")).alias("_row")))


def effective_intervals(versions: DataFrame) -> DataFrame:
    """Non-overlapping time intervals, each with the one version in force.

    Versions may overlap in time (several plan ids, or a version opened
    before an earlier one closed). The interval boundaries are every
    ``valid_from`` and ``valid_to``; within each interval the version in
    force is the one with the latest ``valid_from``, then the smaller
    ``plan_id``. The result is as small as the version table.
    """
    bounds = (versions.select(F.col("valid_from").alias("_b"))
              .unionByName(versions.select(F.col("valid_to").alias("_b")))
              .where(F.col("_b").isNotNull()).distinct())
    order = Window.orderBy("_b")
    spans = bounds.select(F.col("_b").alias("start"), F.lead("_b").over(order).alias("end"))
    covering = spans.join(
        versions,
        (versions.valid_from <= spans.start)
        & (versions.valid_to.isNull() | (versions.valid_to > spans.start)))
    latest_first = -F.unix_micros(F.col("valid_from").cast("timestamp"))
    best = covering.groupBy("start", "end").agg(F.min(F.struct(
        latest_first.alias("_rank"), "plan_id", "valid_from", "price", "price_per_min")).alias("_pick"))
    return best.select("start", "end", *[F.col(f"_pick.{c}").alias(c) for c in
                                         ("plan_id", "valid_from", "price", "price_per_min")])


def fares_as_of(trips: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trip priced under the plan version in force at its start.

    The versions fold into non-overlapping intervals (``effective_intervals``),
    which are listed by the days they touch, so that trips find theirs by an
    equality on the start date. Trips with no version in force get nulls.
    """
    t = trips.select("starttime", "bikeid", "start_station_id", "tripduration")
    last = t.agg(F.max(F.to_date("starttime"))).scalar()
    spans = effective_intervals(versions)
    first_day, last_day = F.to_date("start"), F.least(F.coalesce(F.to_date("end"), last), last)
    spans = spans.where(first_day <= last_day).withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    in_force = ((F.to_date(t.starttime) == spans["_day"]) & (spans.start <= t.starttime)
                & (spans.end.isNull() | (t.starttime < spans.end)))
    return t.join(spans, in_force, "left").select(
        "starttime", "bikeid", "start_station_id", "tripduration", "plan_id", "valid_from",
        trip_fare(F.col("price"), F.col("price_per_min"), F.col("tripduration")).alias("fare"))
