"""Sessionization of each peer's campus gate swipes by inactivity gap.

Sessions do not require matching entries and exits, and can span midnight. Swipes are first merged
into partial sessions within each hour, which are then merged into full sessions. This bounds the
rows per peer in the final stage by the time range, regardless of the number of swipes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.times import to_epoch_secs, from_epoch_secs
from tillmark.operators.sizing import repartition_by_keys, estimate_task_count
from tillmark.schemas import ENTRY, EXIT

SESSION_KEY = ["peer", "session_start"]
DEFAULT_SESSION_GAP_SECS = 8 * 3600
# Size multiplier: a swipe takes a few bytes on disk but expands to a full-size row for sorting.
_SWIPE_WEIGHT = 4


def get_timestamped_swipes(swipes: DataFrame) -> DataFrame:
    """Return entries and exits with epoch seconds in ``at``, dropping null peers and timestamps."""
    epoch_secs = to_epoch_secs(F.col("visit_date"), F.col("visit_secs")).alias("at")
    valid_swipes = swipes.where(F.col("direction").isin(ENTRY, EXIT))
    return valid_swipes.select("record_id", "peer", epoch_secs, "direction").dropna(
        subset=["peer", "at"]
    )


def _merged(
    partial_sessions: DataFrame, keys: Sequence[str], gap_secs: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_at", "record_id")
    idle_secs = F.col("first_at") - F.lag("last_at").over(window)
    is_reentry = (F.lag("last_direction").over(window) == EXIT) & (
        F.col("first_direction") == ENTRY
    )
    # Timestamps are whole seconds, so adding half a second makes the gap boundary inclusive.
    gap_duration = F.make_interval(
        secs=F.expr(f"last_at - first_at + {gap_secs} + 0.5")
    )
    break_secs = F.when(is_reentry & (idle_secs <= gap_secs), idle_secs)
    return (
        repartition_by_keys(
            partial_sessions, keys, estimate_task_count(partial_sessions, _SWIPE_WEIGHT)
        )
        .withColumns({"turn": F.row_number().over(window), "away": break_secs})
        .groupBy(*keys, F.session_window(F.timestamp_seconds("first_at"), gap_duration))
        .agg(
            F.min("record_id").alias("record_id"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min_by("first_direction", "turn").alias("first_direction"),
            F.max_by("last_direction", "turn").alias("last_direction"),
            F.sum("swipes").alias("swipes"),
            (F.sum("breaks") + F.count("away")).alias("breaks"),
            F.sum(F.col("away_secs") + F.zeroifnull("away")).alias("away_secs"),
        )
        .drop("session_window")
    )


def campus_sessions(
    swipes: DataFrame, gap_secs: int = DEFAULT_SESSION_GAP_SECS
) -> DataFrame:
    """Aggregate the output of ``get_timestamped_swipes`` into one row per session.

    A gap longer than ``gap_secs`` starts a new session. Swipes in the same second are ordered by
    record ID. A break is an exit immediately followed by an entry in the same session, and
    ``away_secs`` is the total break duration.
    """
    if gap_secs < 0:
        raise ValueError("the gap between sessions cannot be negative")
    single_swipe_sessions = swipes.selectExpr(
        "peer",
        "record_id",
        "at div 3600 AS hour",
        "at AS first_at",
        "at AS last_at",
        "direction AS first_direction",
        "direction AS last_direction",
        "1L AS swipes",
        "0L AS breaks",
        "0L AS away_secs",
    )
    return _merged(
        _merged(single_swipe_sessions, ["peer", "hour"], gap_secs), ["peer"], gap_secs
    ).select(
        "peer",
        from_epoch_secs(F.col("first_at")).alias("session_start"),
        from_epoch_secs(F.col("last_at")).alias("session_end"),
        "swipes",
        "breaks",
        "away_secs",
    )
