"""Remaining prerequisite paths for each peer and curriculum goal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.ordering import with_row_number
from tillmark.operators.school.reviews import PASSED, has_outcome
from tillmark.operators.skew import lookup, top_n_per_group
from tillmark.scratch import materialize

# Each row holds a path, the cumulative XP along it and the next parent (beyond). No task is visited
# twice, so the task count bounds the recursion depth. LIMIT ALL disables Spark's recursion row limit.
_WALKS_SQL = """
WITH RECURSIVE walks(goal, path, xp, beyond) MAX RECURSION LEVEL {levels} AS (
    SELECT title, array(title), array(zeroifnull(max_xp)), parent_task FROM {goals}
    UNION ALL
    SELECT goal, path || array(title),
           xp || array(zeroifnull(element_at(xp, -1)) + zeroifnull(max_xp)), parent_task
    FROM walks JOIN {tasks} ON title = beyond
    WHERE NOT array_contains(path, title)
)
SELECT * FROM walks LIMIT ALL"""


def _build_full_walks(tasks: DataFrame, goals: Sequence[str] | None) -> DataFrame:
    """Build the full prerequisite path for each goal, numbering the goals from 1."""
    if goals is None:
        goal_tasks = tasks.join(
            tasks.select(F.col("parent_task").alias("title")), "title", "left_anti"
        )
    else:
        goal_tasks = tasks.where(F.col("title").isin(list(goals)))
    query = _WALKS_SQL.replace("{levels}", str(tasks.count() + 1))
    paths = materialize(tasks.sparkSession.sql(query, goals=goal_tasks, tasks=tasks))
    longest_paths = top_n_per_group(paths, ["goal"], [F.size("path").desc()], 1).drop(
        "place"
    )
    return with_row_number(longest_paths, ["goal"], "goal_no")


def task_routes(
    outcomes: DataFrame,
    peers: DataFrame,
    tasks: DataFrame,
    goals: Sequence[str] | None = None,
) -> DataFrame:
    """Return each peer's remaining route to every goal they have not passed.

    ``goals`` are task titles and default to the leaf tasks. A route follows parent links from its
    goal until the next parent is passed, missing or already visited. It is ``blocked`` if that
    parent is non-null but not passed, for example in a cycle.

    The curriculum is traversed once. A peer's route is the goal's path truncated before the first
    passed task on it, so the data collected per peer is bounded by the number of tasks.
    """
    paths = _build_full_walks(tasks, goals)
    path_tasks = paths.selectExpr("explode(path || array(beyond)) AS task").distinct()
    passed_tasks = (
        lookup(outcomes.where(has_outcome(PASSED)), path_tasks, ["task"], "left_semi")
        .groupBy("peer")
        .agg(F.collect_set("task").alias("passed"))
    )
    peer_goals = (
        peers.select(F.col("nickname").alias("peer"))
        .join(passed_tasks, "peer", "left")
        .withColumn("goal_no", F.explode(F.sequence(F.lit(0), F.lit(paths.count()))))
    )
    first_pass_sql = "get(array_intersect(path || array(beyond), passed), 0)"
    return (
        lookup(peer_goals, paths, ["goal_no"])
        .withColumn("first_pass", F.expr(first_pass_sql))
        .withColumn("place", F.expr("nullifzero(array_position(path, first_pass))"))
        .withColumn("task_count", F.expr("int(coalesce(place - 1, size(path)))"))
        .where("task_count > 0")
        .selectExpr(
            "peer",
            "goal",
            "element_at(path, task_count) AS next_task",
            "task_count",
            "array_join(reverse(slice(path, 1, task_count)), ' > ') AS route",
            "element_at(xp, task_count) AS route_xp",
            "first_pass IS NULL AND beyond IS NOT NULL AS blocked",
        )
    )
