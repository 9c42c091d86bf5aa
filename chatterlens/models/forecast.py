"""A day-ahead forecast of each keyword rule's hourly volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chatterlens.functions.clock import HOUR_MS
from chatterlens.operators.joins import shuffle_join
from chatterlens.operators.posts import with_valid_millis
from chatterlens.operators.rules import match_rules
from chatterlens.sources.scratch import materialize


def forecast_day(volumes: DataFrame, first_hour: int, start_hour: int) -> DataFrame:
    """Forecast the 24 hours from ``start_hour``, given ``rule_id``, ``hour`` and ``count``.

    The training window is ``[first_hour, start_hour)``. The forecast is the rule's own mean for
    that hour of the day, so no rule is biased by the daily seasonality of the others.
    """
    # Map each historical hour to the forecast hour with the same time of day.
    history = volumes.filter(f"hour < {start_hour}").selectExpr(
        "rule_id", f"{start_hour} + pmod(hour - {start_hour}, 24) AS hour", "count"
    )
    hours_expr = f"explode(sequence(bigint({start_hour}), {start_hour + 23})) AS hour"
    zeros = (
        history.select("rule_id")
        .distinct()
        .selectExpr("rule_id", hours_expr, "0L AS count")
    )
    mean_expr = f"sum(count) / greatest((hour - {first_hour}) div 24, 1) AS forecast"
    return history.unionByName(zeros).groupBy("rule_id", "hour").agg(expr(mean_expr))


def backtest_last_day(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``forecast`` and ``actual`` for the 24 full hours before the latest post's hour."""
    hourly = with_valid_millis(posts).selectExpr(
        f"millis div {HOUR_MS} AS hour", "text"
    )
    first_hour, last_hour = hourly.selectExpr(
        "nvl(min(hour), 0)", "nvl(max(hour), 0)"
    ).first()
    volumes = materialize(match_rules(hourly, rules).groupBy("rule_id", "hour").count())
    forecast = forecast_day(volumes, first_hour, last_hour - 24)
    return shuffle_join(forecast, volumes, ["rule_id", "hour"], "left").selectExpr(
        "rule_id",
        f"timestamp_millis(hour * {HOUR_MS}) AS hour_start",
        "nvl(count, 0) AS actual",
        "forecast",
    )
