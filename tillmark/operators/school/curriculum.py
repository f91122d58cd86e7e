"""Curriculum progress metrics: task blocks, task completion and prerequisites."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillmark.functions.exact import percent
from tillmark.operators.graph import compute_ancestor_chains, compute_depths
from tillmark.operators.school.reviews import FAILED, PASSED, has_outcome
from tillmark.operators.skew import lookup
from tillmark.reading import explode_by_reading
from tillmark.scratch import materialize


def _is_in_block(title_col: str, block: str, then: str = "[0-9]+_") -> Column:
    """Match titles starting with the block name and a number, so block K does not match KX1."""
    return F.col(title_col).startswith(block) & F.col(title_col).rlike(
        rf"\A{re.escape(block)}{then}"
    )


def _select_nicknames(peers: DataFrame) -> DataFrame:
    return peers.select(F.col("nickname").alias("peer"))


def _build_task_tree(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        F.col("title").alias("node"), F.col("parent_task").alias("parent")
    )


def closing_task_passes(outcomes: DataFrame, tasks: DataFrame, block: str) -> DataFrame:
    """Return the passed checks for a block's final task (the last title in code point order)."""
    final_task = tasks.where(_is_in_block("title", block)).agg(F.max("title")).scalar()
    is_final_task = _is_in_block("task", block) & (F.col("task") == final_task)
    return outcomes.where(is_final_task & has_outcome(PASSED)).select(
        "check_id", "peer", "check_date"
    )


def block_completers(outcomes: DataFrame, tasks: DataFrame, block: str) -> DataFrame:
    """Return peers who passed every task in a block, with the date they first completed it."""
    block_tasks = tasks.where(_is_in_block("title", block)).select(
        F.col("title").alias("task")
    )
    first_passes = (
        outcomes.where(_is_in_block("task", block) & has_outcome(PASSED))
        .dropna(subset=["peer", "check_date"])
        .groupBy("peer", "task")
        .agg(F.min("check_date").alias("passed_on"))
    )
    return (
        lookup(first_passes, block_tasks, ["task"], "left_semi")
        .groupBy("peer")
        .agg(
            F.max("passed_on").alias("completed_on"), F.count("*").alias("tasks_passed")
        )
        .where(F.col("tasks_passed") == block_tasks.agg(F.count("*")).scalar())
        .drop("tasks_passed")
    )


def block_overlap(
    peers: DataFrame, checks: DataFrame, block1: str, block2: str
) -> DataFrame:
    """Compute the percentage of peers with a check in only block1, only block2, both or neither."""
    in_first, in_second = (
        _is_in_block("task", block, then="[0-9]") for block in (block1, block2)
    )
    started = (
        checks.where(in_first | in_second)
        .groupBy("peer")
        .agg(F.bool_or(in_first).alias("first"), F.bool_or(in_second).alias("second"))
    )
    first, second = F.col("first"), F.col("second")
    segments = {
        "started_block1": first & ~second,
        "started_block2": ~first & second,
        "started_both_blocks": first & second,
        "didnt_start_any_block": ~first & ~second,
    }
    return (
        _select_nicknames(peers)
        .join(started, "peer", "left")
        .fillna(False)
        .agg(
            *(
                percent(F.count_if(cond), F.count("*")).alias(name)
                for name, cond in segments.items()
            )
        )
    )


def passed_two_not_third(
    peers: DataFrame, outcomes: DataFrame, first: str, second: str, third: str
) -> DataFrame:
    """Return peers who passed the first two tasks but not the third.

    ``CODE`` includes peers who never attempted the third task or failed it at least once.
    ``SPEC`` includes peers who never passed it.
    """

    def any_check_with_outcome(task: str, outcome: str) -> Column:
        return F.bool_or((F.col("task") == task) & has_outcome(outcome))

    never_attempted = F.bool_and(F.col("task") != third)
    return (
        outcomes.where(F.col("task").isin(first, second, third))
        .groupBy("peer")
        .agg(
            (
                any_check_with_outcome(first, PASSED)
                & any_check_with_outcome(second, PASSED)
            ).alias("passed_both"),
            (any_check_with_outcome(third, FAILED) | never_attempted).alias("stumbled"),
            any_check_with_outcome(third, PASSED).alias("passed_third"),
        )
        .where("passed_both")
        .join(_select_nicknames(peers), "peer")
        .select(
            explode_by_reading(
                {"listed": F.col("stumbled")}, {"listed": ~F.col("passed_third")}
            ),
            "peer",
        )
        .where("listed")
        .drop("listed")
    )


def most_tasks_peer(outcomes: DataFrame) -> DataFrame:
    """Return the peer with the most passed checks (``CODE``) or distinct passed tasks (``SPEC``).

    Ties are broken by nickname in ascending order.
    """
    counts = (
        outcomes.where(has_outcome(PASSED))
        .dropna(subset=["peer", "task"])
        .groupBy("peer")
        .agg(F.count("*").alias("passes"), F.count_distinct("task").alias("tasks"))
    )

    def top_peer_by(count_col: str) -> dict[str, Column]:
        best = F.min(F.struct((-F.col(count_col)).alias("negated"), "peer"))
        return {"peer": best["peer"], "completed_tasks_count": -best["negated"]}

    return counts.select(
        explode_by_reading(top_peer_by("passes"), top_peer_by("tasks"))
    ).dropna(subset="peer")


def task_depth(tasks: DataFrame, task: str | None = None) -> DataFrame:
    """Count the ancestors of each task, or only of ``task``; null for tasks in or below a cycle."""
    depths = compute_depths(_build_task_tree(tasks)).select(
        F.col("node").alias("task"), F.col("depth").cast("int").alias("prev_count")
    )
    return depths if task is None else depths.where(F.col("task") == task)


def find_prerequisite_gaps(outcomes: DataFrame, tasks: DataFrame) -> DataFrame:
    """Find tasks that a peer first attempted before passing all of their prerequisites.

    Each peer's history is collected into an array with at most one entry per task, regardless of
    the number of checks. This avoids shuffling a row for every attempt and ancestor.
    """
    ancestor_chains = compute_ancestor_chains(
        _build_task_tree(tasks)
    ).withColumnRenamed("node", "task")
    attempts = (
        lookup(
            outcomes.dropna(subset=["peer", "check_date"]),
            ancestor_chains,
            ["task"],
            "left_semi",
        )
        .groupBy("peer", "task")
        .agg(
            F.min("check_date").alias("first_date"),
            F.min(F.when(has_outcome(PASSED), F.col("check_date"))).alias("passed_on"),
        )
    )
    prior_passes = F.filter(
        "record", lambda entry: entry["passed_on"] <= F.col("first_date")
    )
    attempts_with_passes = (
        attempts.groupBy("peer")
        .agg(
            F.collect_list(F.struct("task", "first_date", "passed_on")).alias("record")
        )
        .select("peer", "record", F.inline("record"))
        .select("peer", "task", "first_date", prior_passes["task"].alias("passed"))
    )
    return (
        lookup(attempts_with_passes, ancestor_chains, ["task"])
        .withColumn("missing", F.array_except("ancestors", "passed"))
        .where(F.size("missing") > 0)
        .select(
            "peer",
            "task",
            "first_date",
            F.size("missing").cast("long").alias("missing_count"),
            F.get("missing", 0).alias("nearest_missing"),
        )
    )


def _compute_progress(outcomes: DataFrame, peers: DataFrame) -> DataFrame:
    """Compute ``attempts`` and ``days`` to first pass per known peer and task, from dated checks."""
    sort_key = F.struct("check_date", "check_id")
    dated_outcomes = outcomes.dropna(subset=["task", "check_date"])
    checks = materialize(
        lookup(dated_outcomes, _select_nicknames(peers), ["peer"], "left_semi").select(
            "peer", "task", sort_key.alias("turn"), has_outcome(PASSED).alias("passed")
        )
    )
    first_passes = (
        checks.where("passed")
        .groupBy("peer", "task")
        .agg(F.min("turn").alias("first_pass"))
    )
    days_to_pass = F.datediff(F.min("first_pass.check_date"), F.min("turn.check_date"))
    return (
        lookup(checks, first_passes, ["peer", "task"], "left")
        .groupBy("peer", "task")
        .agg(
            F.expr("sum(int(turn <= first_pass)) AS attempts"),
            days_to_pass.alias("days"),
        )
    )


def task_funnel(outcomes: DataFrame, peers: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count peers per task at each funnel stage: eligible but not started, attempted and passed.

    A peer is eligible for a task after passing its parent, if it has one. Among peers who passed,
    ``mean_attempts`` is the average number of checks needed, and ``p90_days`` is the 90th
    percentile of days from first check to first pass.
    """
    progress = materialize(_compute_progress(outcomes, peers))
    completions = progress.dropna(subset="days")
    curriculum = tasks.select(F.col("title").alias("task"), "parent_task")

    # Compute the percentile from a histogram to avoid moving all of a task's rows to one partition.
    by_task = Window.partitionBy("task")
    count = F.col("count")
    reaches_p90 = 10 * F.sum(count).over(by_task.orderBy("days")) >= 9 * F.sum(
        count
    ).over(by_task)
    p90_by_task = (
        completions.groupBy("task", "days")
        .count()
        .select("task", F.when(reaches_p90, F.col("days")).alias("days"))
        .groupBy("task")
        .agg(F.min("days").alias("p90_days"))
    )
    eligible = completions.select(
        "peer", F.col("task").alias("parent_task"), F.lit(1).alias("may")
    )
    attempt_stats = (
        lookup(
            lookup(progress, curriculum, ["task"]),
            eligible,
            ["peer", "parent_task"],
            "left",
        )
        .groupBy("task")
        .agg(
            F.count("*").alias("tried_peers"),
            F.count("days").alias("passed_peers"),
            F.avg("attempts").alias("mean_attempts"),
            F.expr("count_if(may = 1 OR parent_task IS NULL) AS tried_when_able"),
        )
    )
    eligible_count = F.when(F.isnull("parent_task"), peers.count()).otherwise(count)
    return (
        curriculum.join(eligible.groupBy("parent_task").count(), "parent_task", "left")
        .join(attempt_stats, "task", "left")
        .join(p90_by_task, "task", "left")
        .fillna(0, ["count", "tried_when_able", "tried_peers", "passed_peers"])
        .withColumn("ready_peers", eligible_count - F.col("tried_when_able"))
        .select(
            "task",
            "ready_peers",
            "tried_peers",
            "passed_peers",
            "mean_attempts",
            "p90_days",
        )
    )
