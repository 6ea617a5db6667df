"""Funnel matching: ordered steps within a time limit, allowing repeated attempts per key.

Taking the earliest event of each step is not exact under a time limit, because a later attempt may
finish in time when the first does not. Instead, each event is assigned the latest start from which
it is reachable: the maximum such start among the previous step's events so far. This needs one
running maximum per step, so the cost is that of a sort regardless of the number of attempts.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realmscope.operators.joins import split_hot_keys
from realmscope.operators.timelines import (
    MIN_SLICE_ROWS,
    with_running,
    with_running_whole,
)


def find_best_funnel_matches(
    events: DataFrame,
    keys: list[str],
    num_steps: int,
    time_limit: timedelta,
    max_key_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Find the best funnel match for each non-null key that has a ``step`` 1 event.

    A match has one event per step for a prefix of the ``num_steps`` steps, with non-decreasing
    ``ts`` and at most ``time_limit`` between the first and last. The best has the most
    ``steps_reached``, then the shortest ``duration``, then the earliest ``started_at``. ``tries``
    counts the distinct step 1 timestamps, and ``best_try`` is the position of the best match's
    start among them. Duplicate events are ignored.
    """
    step = F.col("step")
    ts = F.col("ts")
    start = F.col("start")
    latest = F.col("latest")

    def match_funnel(
        df: DataFrame, add_running_aggs: Callable[..., DataFrame]
    ) -> DataFrame:
        order_cols = ["ts", "step"]
        attempt_agg = {"best_try": (F.sum, (step == 1).cast("long"))}
        initial_start = F.when(step == 1, F.struct(ts.alias("started_at"), "best_try"))
        df = add_running_aggs(df.distinct(), keys, order_cols, attempt_agg).withColumn(
            "start", initial_start
        )
        for step_number in range(2, num_steps + 1):
            latest_start_agg = {
                "latest": (F.max, F.when(step == step_number - 1, start))
            }
            updated_start = F.when(step != step_number, start).when(
                ts - latest.started_at <= time_limit, latest
            )
            df = add_running_aggs(df, keys, order_cols, latest_start_agg)
            df = df.select(*keys, *order_cols, updated_start.alias("start"))
        duration = (ts - start.started_at).alias("duration")
        best_match = F.min(
            F.struct(-step, duration, start, step.alias("steps_reached"))
        )
        return (
            df.filter(start.isNotNull())
            .groupBy(*keys)
            .agg(F.count_if(step == 1).alias("tries"), best_match.alias("best"))
            .select(
                *keys, "tries", "best.start.*", "best.steps_reached", "best.duration"
            )
        )

    regular_rows, hot_rows = split_hot_keys(
        events.select(*keys, step, ts), keys, max_key_rows
    )
    matches = match_funnel(regular_rows.repartition(*keys), with_running_whole)
    return (
        matches
        if hot_rows is None
        else matches.union(match_funnel(hot_rows, with_running))
    )
