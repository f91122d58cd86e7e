"""Point-in-interval range joins, implemented as equi-joins on time bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.operators.skew import get_shuffle_partitions
from tillmark.scratch import materialize

# Bins are hash-partitioned, so each task needs several for the load to balance.
_BINS_PER_TASK = 8
_GRID_COLUMNS = ("_origin", "_end", "_width")


def _build_bin_grids(points: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute the time range and bin width of each hot key.

    A fixed number of bins is allocated across keys in proportion to their point counts. Keys with
    fewer than two bins are omitted, so the result has fewer rows than there are bins.
    """
    total_bins = _BINS_PER_TASK * get_shuffle_partitions(points)
    bin_count = F.floor(F.count("*") / max(points.count(), 1) * total_bins).alias(
        "bins"
    )
    return (
        points.groupBy(key)
        .agg(bin_count, F.min(time_col).alias("_origin"), F.max(time_col).alias("_end"))
        .where("bins > 1")
        .selectExpr(key, "_origin", "_end", "(_end - _origin) div bins + 1 AS _width")
    )


def _bin_index(time_col: str) -> Column:
    return F.expr(
        f"zeroifnull((least(greatest({time_col}, _origin), _end) - _origin) div _width)"
    )


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
    how="inner",
) -> DataFrame:
    """Join points to intervals on ``key`` where ``start_col <= time_col <= end_col``.

    Times are integers, and a null key or time never matches. Intervals may overlap or have zero
    length. ``how`` is ``inner`` or ``left``. ``points`` is scanned several times.

    Each point falls in one bin and each interval is replicated to every bin it overlaps, so a pair
    matches only once. Most keys have a single bin; hot keys get enough to spread them across tasks.
    """
    grids = F.broadcast(materialize(_build_bin_grids(points, key, time_col)))
    binned_points = (
        points.join(grids, key, "left")
        .withColumn("_bin", _bin_index(time_col))
        .drop(*_GRID_COLUMNS)
    )
    binned_intervals = (
        intervals.where(F.col(start_col) <= F.col(end_col))
        .join(grids, key, "left")
        .withColumn(
            "_reached",
            F.explode(F.sequence(_bin_index(start_col), _bin_index(end_col))),
        )
        .withColumnRenamed(key, "_key")
        .drop(*_GRID_COLUMNS)
    )
    condition = F.expr(
        f"{key} = _key AND _bin = _reached AND {time_col} BETWEEN {start_col} AND {end_col}"
    )
    return binned_points.join(binned_intervals, condition, how).drop(
        "_bin", "_key", "_reached"
    )
