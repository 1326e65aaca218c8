"""As-of join of events to a daily state series, whose size is bounded by the number of days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    on: Sequence[str],
    date_col: str,
    same_day: bool = True,
) -> DataFrame:
    """Add the latest state as of each event's date as a `state` struct, or null if there is none.

    Both DataFrames must have the `on` and `date_col` columns, with one state per key and day.
    `same_day` controls whether a state from the event's own day can match. A union and a window
    are used instead of a join, so each event matches at most one state.
    """
    state = F.struct(*(name for name in states.columns if name not in on))
    timeline = events.withColumn("is_event", F.lit(True)).unionByName(
        states.select(
            *on, date_col, state.alias("state"), F.lit(False).alias("is_event")
        ),
        allowMissingColumns=True,
    )
    tiebreaker = F.asc("is_event") if same_day else F.desc("is_event")
    window = (
        Window.partitionBy(*on)
        .orderBy(date_col, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_state = F.last("state", ignorenulls=True).over(window)
    return timeline.withColumn("state", latest_state).where("is_event").drop("is_event")
