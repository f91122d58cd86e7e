"""Campus attendance metrics from badge swipes. Times are seconds since midnight."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import percent
from tillmark.reading import explode_by_reading
from tillmark.schemas import ENTRY, EXIT

PEER_DAY_KEY = ("peer", "visit_date")

_NOON_SECS = 12 * 3600


def _is_entry() -> Column:
    return F.col("direction") == ENTRY


def _filter_by_day(swipes: DataFrame, day: date) -> DataFrame:
    return swipes.where(F.col("visit_date") == day)


def _filter_complete_swipes(swipes: DataFrame) -> DataFrame:
    """Keep entries and exits with a non-null peer, date and time."""
    return swipes.where(F.col("direction").isin(ENTRY, EXIT)).dropna(
        subset=[*PEER_DAY_KEY, "visit_secs"]
    )


def compute_daily_presence(swipes: DataFrame) -> DataFrame:
    """Compute entry and exit counts, time on campus and a still-inside flag per peer and day.

    Time on campus is null unless the counts match. This is a single order-independent aggregation,
    so it also supports streaming input.
    """
    entries = F.count_if(_is_entry())
    exits = F.count_if(~_is_entry())
    secs = F.col("visit_secs")
    presence_secs = F.sum(F.when(_is_entry(), -secs.cast("long")).otherwise(secs))
    last_swipe = F.max(F.struct("visit_secs", "record_id", "direction"))
    return (
        _filter_complete_swipes(swipes)
        .groupBy(*PEER_DAY_KEY)
        .agg(
            entries.alias("entries"),
            exits.alias("exits"),
            F.when(entries == exits, presence_secs).alias("presence_secs"),
            (last_swipe["direction"] == ENTRY).alias("still_inside"),
        )
    )


def _build_intervals(swipes: DataFrame, opened_by: int, closed_by: int) -> DataFrame:
    """Build an interval for each ``opened_by`` swipe directly followed by a ``closed_by`` swipe.

    Swipes are pre-aggregated to one row per second, so each peer-day window partition is bounded
    by the number of seconds in a day, regardless of swipe volume.
    """
    per_second = (
        _filter_complete_swipes(swipes)
        .groupBy(*PEER_DAY_KEY, "visit_secs")
        .agg(
            F.min_by("direction", "record_id").alias("first_direction"),
            F.max_by("direction", "record_id").alias("last_direction"),
        )
    )
    peer_day_window = Window.partitionBy(*PEER_DAY_KEY).orderBy("visit_secs")
    is_interval = (F.lag("last_direction").over(peer_day_window) == opened_by) & (
        F.col("first_direction") == closed_by
    )
    return (
        per_second.select(
            *PEER_DAY_KEY,
            F.lag("visit_secs").over(peer_day_window).alias("from_secs"),
            F.col("visit_secs").alias("to_secs"),
            is_interval.alias("is_span"),
        )
        .where("is_span")
        .withColumn("length", F.col("to_secs").cast("long") - F.col("from_secs"))
    )


def stayed_all_day(swipes: DataFrame, day: date) -> DataFrame:
    """Return peers with one or two swipes on ``day``, implying they did not leave and re-enter."""
    return (
        _filter_by_day(swipes, day)
        .dropna(subset=["peer", "direction"])
        .groupBy("peer")
        .agg(F.count("*").alias("record_count"))
        .where("record_count <= 2")
    )


def longest_presence(swipes: DataFrame, day: date) -> DataFrame:
    """Return the peer on campus longest on ``day``, among those with equal entry and exit counts."""
    return (
        compute_daily_presence(_filter_by_day(swipes, day))
        .select("peer", "presence_secs")
        .dropna()
        .orderBy(F.desc("presence_secs"), "peer")
        .limit(1)
    )


def last_arrival(swipes: DataFrame, day: date) -> DataFrame:
    """Return the latest entry on ``day``, breaking ties by ascending nickname."""
    return (
        _filter_complete_swipes(_filter_by_day(swipes, day))
        .where(_is_entry())
        .select("peer", "visit_secs")
        .orderBy(F.desc("visit_secs"), "peer")
        .limit(1)
    )


def early_arrivers(swipes: DataFrame, before_secs: int, min_entries: int) -> DataFrame:
    """Return peers who entered strictly before the given time at least ``min_entries`` times."""
    return (
        swipes.where(
            _is_entry() & (F.col("visit_secs") < before_secs) & F.isnotnull("peer")
        )
        .groupBy("peer")
        .agg(F.count("*").alias("entry_count"))
        .where(F.col("entry_count") >= min_entries)
    )


def frequent_leavers(
    swipes: DataFrame, today: date, days: int, allowed_exits: int
) -> DataFrame:
    """Return peers with more than ``allowed_exits`` exits in the ``days`` days ending ``today``.

    ``CODE`` counts every exit; ``SPEC`` excludes each day's final exit, when the peer goes home.
    """
    is_recent = F.col("visit_date").between(today - timedelta(days=days - 1), today)
    exits = F.col("exits")
    return (
        swipes.where((F.col("direction") == EXIT) & is_recent & F.isnotnull("peer"))
        .groupBy("peer")
        .agg(F.count("*").alias("exits"), F.count_distinct("visit_date").alias("days"))
        .select(
            explode_by_reading(
                {"exit_count": exits}, {"exit_count": exits - F.col("days")}
            ),
            "peer",
        )
        .where(F.col("exit_count") > allowed_exits)
        .select("reading", "peer", "exit_count")
    )


def compute_daily_absence(swipes: DataFrame) -> DataFrame:
    """Sum the time between exits and re-entries for each peer and day with a re-entry."""
    absence_intervals = _build_intervals(swipes, opened_by=EXIT, closed_by=ENTRY)
    return absence_intervals.groupBy(*PEER_DAY_KEY).agg(
        F.sum("length").alias("absence_secs")
    )


def long_absences(swipes: DataFrame, day: date, minutes: int) -> DataFrame:
    """Return peers whose total time between exits and re-entries on ``day`` exceeds ``minutes``."""
    absences = compute_daily_absence(_filter_by_day(swipes, day)).drop("visit_date")
    return absences.where(F.col("absence_secs") > minutes * 60)


def early_entries_by_month(swipes: DataFrame, peers: DataFrame) -> DataFrame:
    """Compute the percentage of distinct entries made before noon, grouped by peer birth month.

    ``CODE`` counts only entries made during the birth month; ``SPEC`` counts all entries.
    """
    monthly_counts = (
        _filter_complete_swipes(swipes)
        .where(_is_entry())
        .select(*PEER_DAY_KEY, "visit_secs")
        .distinct()
        .groupBy("peer", F.month("visit_date").alias("month"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(F.col("visit_secs") < _NOON_SECS).alias("early"),
        )
    )
    in_birth_month = F.col("month") == F.month("birthday")
    return (
        monthly_counts.join(
            peers.withColumnRenamed("nickname", "peer").dropna(), "peer"
        )
        .select(
            "*", explode_by_reading({"counts": in_birth_month}, {"counts": F.lit(True)})
        )
        .where("counts")
        .groupBy("reading", F.date_format("birthday", "MMMM").alias("birth_month"))
        .agg(
            F.sum("entries").alias("entry_count"),
            percent(F.sum("early"), F.sum("entries")).alias("early_entries"),
        )
    )


def campus_occupancy(swipes: DataFrame) -> DataFrame:
    """Compute daily visitors, total time on campus, and peak occupancy with its earliest time.

    Visit intervals are aggregated into net arrivals per second, so the running total's window is
    bounded by the number of seconds in a day, regardless of the number of peers.
    """
    is_first_stay = (
        F.row_number().over(Window.partitionBy(*PEER_DAY_KEY).orderBy("to_secs")) == 1
    )
    per_second = (
        _build_intervals(swipes, opened_by=ENTRY, closed_by=EXIT)
        .withColumn("is_first_stay", is_first_stay)
        .selectExpr(
            "visit_date",
            """stack(2, from_secs, 1, length, is_first_stay, to_secs, -1, 0L, false)
               AS (secs, arrivals, length, is_new_visitor)""",
        )
        .groupBy("visit_date", "secs")
        .agg(
            F.sum("arrivals").alias("arrivals"),
            F.sum("length").alias("length"),
            F.count_if("is_new_visitor").alias("visitors"),
        )
    )
    occupancy = F.sum("arrivals").over(Window.partitionBy("visit_date").orderBy("secs"))
    return (
        per_second.withColumn("present", occupancy)
        .groupBy("visit_date")
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum("length").alias("presence_secs"),
            F.max("present").alias("peak_present"),
            F.min_by("secs", F.struct(-F.col("present"), "secs")).alias("peak_secs"),
        )
    )
