"""Compute peer review durations from streaming start and finish events and flag overdue reviews.

This is a stream-stream outer join of starts and finishes, with a watermark equal to the latest
event time minus the time limit. Spark's built-in join evicts starts older than the watermark and
drops their late finishes. Here an expired start only moves from the small open reviews table to
the full durations table, where a late finish can still match and update it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.fields import START, STATUSES
from tillmark.functions.times import SECONDS_PER_DAY, to_epoch_secs
from tillmark.operators.school.reviews import is_event
from tillmark.operators.skew import lookup
from tillmark.operators.stacking import union_by_name
from tillmark.schemas import P2P
from tillmark.scratch import materialize, materialize_with_metric
from tillmark.sources.tables import Append, Change, Replace, Upsert
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import start

DURATIONS = "review_durations"
OPEN_REVIEWS = "open_reviews"
LATE_EVENTS = "late_review_events"
OUTPUT_COLUMNS = (
    "check_id",
    "checking_peer",
    "start_secs",
    "end_secs",
    "duration_secs",
    "review_state",
)
DEFAULT_LIMIT_SECS = 3600

_START_COLUMNS = ("start_secs", "start_event", "checking_peer")


def _to_partial_reviews(events: DataFrame) -> DataFrame:
    """Convert each event to a partial review with only its start time or its end time set."""
    is_start = F.col("status") == START
    event_secs = F.col("event_secs")
    return events.select(
        "check_id",
        "check_date",
        "checking_peer",
        F.col("event_id").alias("start_event"),
        F.when(is_start, event_secs).alias("start_secs"),
        F.when(~is_start, event_secs).alias("end_secs"),
        F.lit(False).alias("was_overdue"),
        F.lit(True).alias("has_news"),
    )


def _merge_partial_reviews(
    partial_reviews: DataFrame, watermark: int | None
) -> DataFrame:
    """Merge partial reviews into one row per check. Duplicates do not affect the result."""
    start_secs = F.col("start_secs")
    end_secs = F.col("end_secs")
    start_struct = F.when(start_secs.isNotNull(), F.struct(*_START_COLUMNS))
    elapsed = end_secs.cast("long") - start_secs
    state = (
        F.when(start_secs.isNull(), "no_start")
        .when(end_secs.isNotNull(), "finished")
        .when(
            to_epoch_secs(F.col("check_date"), start_secs) < F.lit(watermark), "overdue"
        )
        .otherwise("open")
    )
    return (
        partial_reviews.groupBy("check_id", "check_date")
        .agg(
            *(
                F.min(start_struct)[name].alias(name)
                for name in reversed(_START_COLUMNS)
            ),
            *(
                F.max(name).alias(name)
                for name in ("end_secs", "was_overdue", "has_news")
            ),
        )
        .withColumns(
            {
                "duration_secs": F.when(
                    elapsed < 0, elapsed + SECONDS_PER_DAY
                ).otherwise(elapsed),
                "review_state": state,
                "was_overdue": F.col("was_overdue") | (state == "overdue"),
            }
        )
    )


def keep_durations(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limit_secs: int = DEFAULT_LIMIT_SECS,
) -> StreamingQuery:
    """Maintain one ``review_durations`` row per check with a date and a timestamped review event.

    A review runs from its earliest start to its latest finish and may span midnight. An unfinished
    review becomes ``overdue`` once any event is more than ``limit_secs`` later than its start.
    Events that arrive after their review was marked overdue are still applied, and are also
    appended to ``late_review_events``.
    """
    if limit_secs < 0:
        raise ValueError("the limit of a review cannot be negative")

    def process_batch(tables: Warehouse, batch: DataFrame) -> dict[str, Change]:
        dates = tables.matching("checks", batch.select("check_id")).select(
            "check_id", "check_date"
        )
        event_time = to_epoch_secs(F.col("check_date"), F.col("event_secs"))
        dated_events, watermark = materialize_with_metric(
            lookup(batch, dates.dropna(), ["check_id"]),
            F.greatest(
                F.max(event_time) - limit_secs,
                F.lit(tables.note_on(OPEN_REVIEWS)).cast("long"),
            ),
        )
        partial_reviews = [_to_partial_reviews(dated_events)]
        late_events = dated_events.limit(0)
        if DURATIONS in tables:
            existing = materialize(
                tables.matching(DURATIONS, dated_events.select("check_id"))
            )
            partial_reviews += [existing, tables[OPEN_REVIEWS]]
            late_events = lookup(
                dated_events, existing.where("was_overdue"), ["check_id"], "left_semi"
            )
        reviews = materialize(
            _merge_partial_reviews(
                union_by_name(partial_reviews, fill_missing=True), watermark
            )
        )
        is_open = F.col("review_state") == "open"
        changed = reviews.where(F.col("has_news") | ~is_open)
        return {
            DURATIONS: Upsert(changed.drop("has_news"), ["check_id"]),
            OPEN_REVIEWS: Replace(
                reviews.where(is_open).drop("has_news"), note=watermark
            ),
            LATE_EVENTS: Append(late_events.select(*events.columns), ["check_id"]),
        }

    timestamped_events = events.where(
        is_event(P2P, *STATUSES) & F.isnotnull("event_secs")
    )
    return start(
        timestamped_events, warehouse, DURATIONS, process_batch, every, ["checks"]
    )
