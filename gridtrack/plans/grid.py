"""Jobs over the landed daily grid responses.

The monthly jobs aggregate the wide hourly rows directly: each row's fuels are
folded into technologies inside the row, and one aggregation per (zone, month)
computes every technology at once. Rows are never multiplied by the number of
fuels before the shuffle; only the small aggregated result is unpivoted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.periods import days_in_month, month_start, to_twh
from gridtrack.functions.text import parse_day_time
from gridtrack.operators.aggregate import lenient_sum
from gridtrack.operators.periods import expected_days, missing
from gridtrack.operators.reshape import recode_fuels, unpivot_fuels
from gridtrack.operators.targets import target_path
from gridtrack.operators.timeseries import trailing_sum
from gridtrack.sources.store import materialize
from gridtrack.sources.grid import VECTOR_LENGTH, expected_length, parse_responses, position_columns, value_rows, wide_value_rows

WIDE_COLUMNS = ("response_id", "row_no", "zone", "feed", "datetime") + config.ALL_FUEL_COLUMNS


def grid_technologies(feed: str) -> list[tuple[str, tuple[str, ...]]]:
    """Technologies a feed carries, each with the fuel columns folded into it, in fuel order."""
    fuels = config.REALIZED_FUELS if feed == config.REALIZED else config.FORECAST_FUELS
    out: dict[str, list[str]] = {}
    for fuel in fuels:
        if fuel in config.GRID_HYDRO_FUELS:
            tech = "Wasserkraft"
        elif fuel in config.GRID_BIOMASS_FUELS:
            tech = "Biomasse"
        else:
            tech = fuel
        out.setdefault(tech, []).append(config.fuel_column(fuel))
    return [(t, tuple(cols)) for t, cols in out.items()]


def _row_value(columns: Sequence[str]) -> Column:
    """Sum of a row's non-NULL fuel values, NULL when all are NULL."""
    any_known = F.col(columns[0]).isNotNull()
    total = F.coalesce(F.col(columns[0]), F.lit(0.0))
    for c in columns[1:]:
        any_known = any_known | F.col(c).isNotNull()
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return F.when(any_known, total)


def union_ragged_rows(responses: DataFrame) -> DataFrame:
    """Realized and forecast hourly rows of every response, stacked with NULL-filled columns."""
    return wide_value_rows(value_rows(responses)).select(*WIDE_COLUMNS)


def vector_to_columns(responses: DataFrame) -> DataFrame:
    """Realized value vectors of 13 values named by position, with their parsed hour."""
    realized = responses.where(F.col("feed") == config.REALIZED)
    return wide_value_rows(value_rows(realized)).select("response_id", "row_no", "datetime", *config.REALIZED_COLUMNS)


def forecast_wind_pv(responses: DataFrame) -> DataFrame:
    """Forecast rows keeping wind and PV under their own names; the total is dropped."""
    forecast = responses.where(F.col("feed") == config.FORECAST)
    rows = wide_value_rows(value_rows(forecast))
    return rows.select(
        "response_id", "row_no", "zone", "datetime",
        F.col("wind").alias("wind_forecast_mw"), F.col("pv").alias("pv_forecast_mw"),
    )


def long_fuels(responses: DataFrame) -> DataFrame:
    """One row per hourly row and fuel of its feed, NULL values kept."""
    return unpivot_fuels(union_ragged_rows(responses))


def long_technologies(responses: DataFrame) -> DataFrame:
    """Unpivoted fuels with the technology each one is folded into."""
    return recode_fuels(long_fuels(responses))


def _feed_stack(prefix: str, feed: str) -> Column:
    return F.array(*[
        F.struct(F.lit(tech).alias("technology"), F.col(f"{prefix}{tech}").alias("value"))
        for tech, _ in grid_technologies(feed)
    ])


def _by_feed_technologies(wide: DataFrame, keys: Sequence[Column | str], lenient: bool) -> DataFrame:
    """Aggregate wide rows per ``keys`` (which include ``feed``) into one row per technology."""
    techs = {t: cols for feed in config.FEEDS for t, cols in grid_technologies(feed)}
    aggs = []
    for tech, cols in techs.items():
        total = F.sum(_row_value(cols))
        aggs.append((F.coalesce(total, F.lit(0.0)) if lenient else total).alias(f"t_{tech}"))
    grouped = wide.groupBy(*keys).agg(*aggs)
    stacked = F.when(F.col("feed") == config.REALIZED, _feed_stack("t_", config.REALIZED)).when(
        F.col("feed") == config.FORECAST, _feed_stack("t_", config.FORECAST)
    )
    cols = [c for c in grouped.columns if not c.startswith("t_")]
    return grouped.select(*cols, F.inline(stacked))


def sum_lenient(responses: DataFrame) -> DataFrame:
    """Per (zone, feed, datetime, technology): sum of the non-NULL values, 0 when all are NULL.

    Repeated hours, repeated value rows and refetched responses all add up; a
    NULL ``datetime`` forms its own group.
    """
    wide = union_ragged_rows(responses)
    out = _by_feed_technologies(wide, ["zone", "feed", "datetime"], lenient=True)
    return out.select("zone", "feed", "datetime", "technology", "value")


def select_feed(hourly: DataFrame) -> DataFrame:
    """Keep each technology only from the feed it is taken from (PV from the forecast)."""
    cond = None
    for tech, feed in config.GRID_FEED_BY_TECHNOLOGY:
        c = (F.col("feed") == feed) & (F.col("technology") == tech)
        cond = c if cond is None else cond | c
    return hourly.where(cond)


def monthly_rollup_wide(wide: DataFrame) -> DataFrame:
    """Per (zone, feed, month, technology): lenient monthly total in MWh (never NULL)."""
    timed = wide.where(F.col("datetime").isNotNull()).withColumn("month", month_start(F.col("datetime")))
    out = _by_feed_technologies(timed, ["zone", "feed", "month"], lenient=True)
    return out.select("zone", "feed", "month", "technology", "value")


def monthly_rollup(responses: DataFrame) -> DataFrame:
    """Hourly technology totals rolled up to calendar months, keyed by their first day."""
    return monthly_rollup_wide(union_ragged_rows(responses))


def zero_to_null(monthly: DataFrame) -> DataFrame:
    """Monthly totals of exactly zero become NULL."""
    return monthly.withColumn("value", F.nullif(F.col("value"), F.lit(0.0)))


def apg_monthly_wide(wide: DataFrame) -> DataFrame:
    """Monthly TWh per (zone, month, technology) from stacked hourly rows of both feeds.

    Biomasse, Wasserkraft and Wind come from the realized feed, PV from the
    forecast. A row exists when at least one value row of the right feed has a
    parsed time in the month; a total of exactly 0, or no known value, is NULL.
    """
    timed = wide.where(F.col("datetime").isNotNull())
    fuels = dict(grid_technologies(config.REALIZED))
    fuels.update({t: c for t, c in grid_technologies(config.FORECAST) if t == "PV"})
    aggs = []
    for tech, feed in config.GRID_FEED_BY_TECHNOLOGY:
        from_feed = F.col("feed") == feed
        aggs.append(F.sum(F.when(from_feed, _row_value(fuels[tech]))).alias(f"s_{tech}"))
        aggs.append(F.count(F.when(from_feed, F.lit(1))).alias(f"n_{tech}"))
    grouped = timed.groupBy("zone", month_start(F.col("datetime")).alias("month")).agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(tech).alias("technology"), F.col(f"s_{tech}").alias("value"), F.col(f"n_{tech}").alias("n"))
        for tech, _ in config.GRID_FEED_BY_TECHNOLOGY
    ])
    return grouped.select("zone", "month", F.inline(stacked)).where(F.col("n") > 0).select(
        "zone", "month", "technology", to_twh(F.nullif(F.col("value"), F.lit(0.0))).alias("value")
    )


def apg_monthly(responses: DataFrame) -> DataFrame:
    """Monthly TWh per zone and technology from both grid feeds, PV from the forecast."""
    return apg_monthly_wide(union_ragged_rows(responses))


def apg_tracker(monthly: DataFrame, targets: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Target path plus trailing twelve-month actuals per zone and technology (TWh per year).

    The monthly values are already in TWh, so the baseline is not rescaled.
    The small monthly table is checkpointed once, so the responses are parsed
    once for its three consumers.
    """
    monthly = materialize(monthly)
    target = target_path(monthly, targets, keys, scale=None)
    actual = trailing_sum(monthly, [*keys, "technology"]).select(
        *keys, "month", "technology", F.lit(config.ACTUAL_LABEL).alias("series_type"), "value"
    )
    return target.unionByName(actual)


def forecast_vs_realized(responses: DataFrame, technologies: Sequence[str] = ("Wind", "PV")) -> DataFrame:
    """Forecast against realized monthly energy per zone, month and technology.

    Only months where both feeds have rows appear; ``ratio`` is NULL when the
    realized energy is 0.
    """
    wide = union_ragged_rows(responses).where(F.col("datetime").isNotNull())
    aggs = [
        F.count(F.when(F.col("feed") == config.REALIZED, 1)).alias("n_r"),
        F.count(F.when(F.col("feed") == config.FORECAST, 1)).alias("n_f"),
    ]
    for tech in technologies:
        col = config.fuel_column(tech)
        for feed, short in ((config.REALIZED, "r"), (config.FORECAST, "f")):
            aggs.append(F.coalesce(F.sum(F.when(F.col("feed") == feed, F.col(col))), F.lit(0.0)).alias(f"{short}_{tech}"))
    grouped = wide.groupBy("zone", month_start(F.col("datetime")).alias("month")).agg(*aggs).where(
        (F.col("n_r") > 0) & (F.col("n_f") > 0)
    )
    stacked = F.array(*[
        F.struct(F.lit(t).alias("technology"), F.col(f"r_{t}").alias("realized_mwh"), F.col(f"f_{t}").alias("forecast_mwh"))
        for t in technologies
    ])
    out = grouped.select("zone", "month", F.inline(stacked))
    return out.withColumn(
        "ratio", F.when(F.col("realized_mwh") != 0, F.col("forecast_mwh") / F.col("realized_mwh"))
    )


def renewable_share(responses: DataFrame) -> DataFrame:
    """The renewable share of each zone's generation per month, and in the month's worst hour.

    Rows (zone, month, hours, renewable_mwh, fossil_mwh, share, lowest_share). The
    latest response of each day counts, and an hour only if both feeds have it. PV
    is the forecast feed's, which includes self-consumption; all else is realized.
    """
    latest = responses.join(latest_response_per_day(responses).select("response_id"), "response_id", "left_semi")
    rows = wide_value_rows(value_rows(latest)).where(F.col("datetime").isNotNull())
    realized = F.col("feed") == config.REALIZED
    fossil = [config.fuel_column(fuel) for fuel in config.GRID_FOSSIL_FUELS]
    renewable = [c for c in config.REALIZED_COLUMNS if c not in fossil and c != "pv"]
    hourly = rows.groupBy("zone", "datetime").agg(
        F.count(F.when(realized, 1)).alias("n_realized"), F.count(F.when(F.col("feed") == config.FORECAST, 1)).alias("n_forecast"),
        lenient_sum(F.when(realized, _row_value(renewable)).otherwise(F.col("pv"))).alias("renewable"),
        lenient_sum(F.when(realized, _row_value(fossil))).alias("fossil"),
    ).where("n_realized > 0 and n_forecast > 0")

    def share(renewable: Column, fossil: Column) -> Column:
        return F.when(renewable + fossil != 0, renewable / (renewable + fossil))

    monthly = hourly.groupBy("zone", month_start(F.col("datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("renewable").alias("renewable_mwh"), F.sum("fossil").alias("fossil_mwh"),
        F.min(share(F.col("renewable"), F.col("fossil"))).alias("lowest_share"),
    )
    return monthly.withColumn("share", share(F.col("renewable_mwh"), F.col("fossil_mwh"))).select(
        "zone", "month", "hours", "renewable_mwh", "fossil_mwh", "share", "lowest_share"
    )


def realized_full_months(responses: DataFrame, technologies: Sequence[str]) -> DataFrame:
    """Monthly TWh of the realized feed per zone and technology, scaled up for the hours that have not landed.

    The total is that of :func:`apg_monthly`, times the month's hours over the
    value rows landed for it. Both come from one pass over the responses.
    """
    rows = value_rows(responses.where(F.col("feed") == config.REALIZED)).where(F.col("datetime").isNotNull())
    usable = F.col("n_values") == VECTOR_LENGTH[config.REALIZED]
    named = rows.select("zone", month_start(F.col("datetime")).alias("month"), usable.alias("usable"), *position_columns(F.col("values"), F.col("feed")))
    fuels = dict(grid_technologies(config.REALIZED))
    grouped = named.groupBy("zone", "month").agg(
        F.count(F.lit(1)).alias("landed"), F.count(F.when(F.col("usable"), 1)).alias("n"),
        *[F.sum(F.when(F.col("usable"), _row_value(fuels[t]))).alias(f"s_{t}") for t in technologies],
    ).where("n > 0")
    stacked = F.array(*[F.struct(F.lit(t).alias("technology"), F.nullif(F.col(f"s_{t}"), F.lit(0.0)).alias("value")) for t in technologies])
    hours = days_in_month(F.col("month")) * 24
    return grouped.select("zone", "month", "landed", F.inline(stacked)).select(
        "zone", "month", "technology", (to_twh(F.col("value")) * hours / F.col("landed")).alias("value")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reason``: the first problem found, NULL for a usable response.

    Problems in order: ``null_body``, ``bad_json``, ``no_rows``, ``bad_length``
    (a vector not of the feed's length) and ``bad_time`` (a value row whose
    date or time does not parse).
    """
    return classify_parsed(parse_responses(responses))


def classify_parsed(parsed: DataFrame) -> DataFrame:
    """:func:`classify_responses` from responses already passed through ``parse_responses``."""
    rows = F.col("rows")
    need = F.coalesce(expected_length(F.col("feed")), F.lit(-1))
    bad_length = F.exists(rows, lambda r: F.coalesce(F.array_size(r["V"]), F.lit(0)) != need)
    bad_time = F.exists(rows, lambda r: parse_day_time(r["DF"], r["TF"]).isNull())
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(rows.isNull() | (F.size(rows) == 0), F.lit("no_rows"))
        .when(bad_length, F.lit("bad_length"))
        .when(bad_time, F.lit("bad_time"))
    )
    return parsed.select("response_id", "zone", "feed", "day", reason.alias("reason"))


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be used in full, with the first reason found."""
    return classify_responses(responses).where(F.col("reason").isNotNull())


def latest_response_per_day(responses: DataFrame) -> DataFrame:
    """The most recently fetched response per (zone, feed, day); ties go to the larger id.

    ``max`` over a struct is a partial aggregate, so refetch-heavy days cost no
    more than others.
    """
    best = responses.groupBy("zone", "feed", "day").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("b")
    )
    return best.select("zone", "feed", "day", F.col("b.response_id").alias("response_id"),
                       F.col("b.fetched_at").alias("fetched_at"))


def response_hour_coverage(responses: DataFrame) -> DataFrame:
    """Per (zone, feed, month): value rows landed, distinct hours, hours expected, repeats."""
    timed = value_rows(responses).where(F.col("datetime").isNotNull())
    agg = timed.groupBy("zone", "feed", month_start(F.col("datetime")).alias("month")).agg(
        F.count(F.lit(1)).alias("value_rows"), F.count_distinct("datetime").alias("distinct_hours")
    )
    return agg.select(
        "zone", "feed", "month", "value_rows", "distinct_hours",
        (days_in_month(F.col("month")) * 24).cast("bigint").alias("expected_hours"),
        (F.col("value_rows") - F.col("distinct_hours")).alias("repeated_rows"),
    )


def zones(responses: DataFrame) -> DataFrame:
    """Distinct zones of the landed responses."""
    return responses.select("zone").distinct()


def expected_response_days(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (zone, feed, day) the landed zones must cover in [start, end], with request windows."""
    return expected_days(zones(responses), start, end)


def missing_responses(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Expected (zone, feed, day) with no landed response at all (bad bodies count as landed)."""
    expected = expected_days(zones(responses), start, end).select("zone", "feed", "day")
    return missing(expected, responses, ["zone", "feed", "day"])


def refetch_plan(responses: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """The day ranges in [start, end] to request again per zone and feed: nothing usable landed for them.

    A day is good if one of its responses is free of problems, bad if all have
    one, else missing. Each row is a longest run of days that are not good:
    what lies between two good days next to each other. Only landed days are
    sorted, never the whole calendar; a day outside the range closes each end.
    """
    in_range = F.col("day").between(F.lit(start), F.lit(end)) & F.col("feed").isin(*config.FEEDS)
    landed = classify_responses(responses.where(in_range)).groupBy("zone", "feed", "day").agg(
        F.bool_or(F.col("reason").isNull()).alias("good")
    )
    edges = F.array(F.lit(start - dt.timedelta(days=1)), F.lit(end + dt.timedelta(days=1)))
    feeds = zones(responses).select("zone", F.explode(F.array(*map(F.lit, config.FEEDS))).alias("feed"))
    days = landed.unionByName(feeds.select("zone", "feed", F.explode(edges).alias("day"), F.lit(True).alias("good")))
    series = Window.partitionBy("zone", "feed").orderBy("day")
    good = days.withColumn("bad_so_far", F.count(F.when(~F.col("good"), 1)).over(series)).where("good")
    gaps = good.select(
        "zone", "feed",
        F.date_add(F.lag("day").over(series), 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (F.col("bad_so_far") - F.lag("bad_so_far").over(series)).alias("bad_days"),
    ).where(F.col("first_day") <= F.col("last_day"))
    length = F.date_diff("last_day", "first_day") + 1
    return gaps.select("zone", "feed", "first_day", "last_day", (length - F.col("bad_days")).alias("missing_days"), "bad_days")
