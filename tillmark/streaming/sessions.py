"""Incremental sessionization of campus swipes, including arbitrarily late ones.

A late swipe can extend a session, merge two sessions or split a break, so it cannot be applied to
aggregates alone, and a streaming session window would drop it once the watermark has passed. The
swipes are therefore stored, bucketed by day, and the sessions a micro-batch may affect are
recomputed from their swipes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillmark.functions.times import from_epoch_secs
from tillmark.operators.school.sessions import (
    SESSION_KEY,
    DEFAULT_SESSION_GAP_SECS,
    campus_sessions,
    get_timestamped_swipes,
)
from tillmark.scratch import materialize
from tillmark.sources.tables import Append, Change, Upsert
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runner import start

LIVE_SESSIONS = "live_sessions"
SESSION_SWIPES = "session_swipes"


def _event_timestamp() -> Column:
    return from_epoch_secs(F.col("at"))


def _to_epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _find_sessions_within_gap(
    tables: Warehouse, swipes: DataFrame, gap_secs: int
) -> DataFrame:
    """Return stored sessions within ``gap_secs`` of each peer's daily range of new swipe times."""
    time_ranges = swipes.groupBy(F.col("peer").alias("swiper"), "day").agg(
        from_epoch_secs(F.min("at") - gap_secs).alias("since"),
        from_epoch_secs(F.max("at") + gap_secs).alias("until"),
    )
    overlaps = F.expr(
        "peer = swiper AND session_start <= until AND session_end >= since"
    )
    return tables.near(LIVE_SESSIONS, swipes).join(time_ranges, overlaps, "left_semi")


def _get_session_swipes(tables: Warehouse, sessions: DataFrame) -> DataFrame:
    start_ts = F.col("session_start")
    end_ts = F.col("session_end")
    session_days = sessions.withColumn(
        "day", F.explode(F.sequence(_to_epoch_day(start_ts), _to_epoch_day(end_ts)))
    )
    swipes = tables.near(SESSION_SWIPES, session_days)
    matched = swipes.join(session_days, ["peer", "day"]).where(
        _event_timestamp().between(start_ts, end_ts)
    )
    return matched.select(*swipes.columns)


def keep_sessions(
    swipes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    gap_secs: int = DEFAULT_SESSION_GAP_SECS,
) -> StreamingQuery:
    """Maintain ``live_sessions`` as the result of ``campus_sessions`` over all swipes received.

    ``gap_secs`` cannot change once the table exists.
    """
    if gap_secs < 0 or warehouse.reopened().note_on(LIVE_SESSIONS) not in (
        None,
        gap_secs,
    ):
        raise ValueError(
            "the gap cannot be negative, or differ from that of the stored sessions"
        )

    def process_batch(tables: Warehouse, batch: DataFrame) -> dict[str, Change]:
        new_swipes = swipes_to_merge = materialize(
            batch.withColumn("day", _to_epoch_day(_event_timestamp()))
        )
        stale_sessions = None
        if LIVE_SESSIONS in tables:
            stale_sessions = materialize(
                _find_sessions_within_gap(tables, new_swipes, gap_secs)
            )
            # Materialize separately so the merge is sized from these swipes, not the whole table.
            swipes_to_merge = new_swipes.unionByName(
                materialize(_get_session_swipes(tables, stale_sessions))
            )
        merged_sessions = campus_sessions(swipes_to_merge, gap_secs)
        return {
            LIVE_SESSIONS: Upsert(
                merged_sessions, SESSION_KEY, stale_sessions, ["peer"], note=gap_secs
            ),
            SESSION_SWIPES: Append(new_swipes, ["day"]),
        }

    return start(
        get_timestamped_swipes(swipes), warehouse, LIVE_SESSIONS, process_batch, every
    )
