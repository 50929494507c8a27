"""Daily grid-operator responses landed as JSON text.

Each response holds ``ResponseData.ValueRows``: one value row per hour with a
day-first date ``DF``, a time ``TF`` and a vector ``V`` of objects whose first
field is the value. The realized feed carries 13 fuels, the forecast feed 3.
Bodies are parsed once with a declared schema. Each is parsed as one field of a
document that has another field after it: if that one is not reached, the body
was cut off, has something behind it or is not JSON for another reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.text import parse_day_time
from gridtrack.functions.values import first_fields, named_fields

# The field that follows the body; no body has it.
AFTER_BODY = "_after_the_body"
RESPONSE_SCHEMA = (
    "body struct<ResponseData: struct<ValueRows: array<struct<DF: string, TF: string, V: array<map<string,string>>>>>>, "
    f"{AFTER_BODY} boolean"
)

# Length of a usable value vector per feed.
VECTOR_LENGTH = {config.REALIZED: len(config.REALIZED_FUELS), config.FORECAST: len(config.FORECAST_FUELS)}


def feed_columns(feed: str) -> tuple[str, ...]:
    """Fuel columns of a feed's wide hourly table, in vector order."""
    return config.REALIZED_COLUMNS if feed == config.REALIZED else config.FORECAST_COLUMNS


def expected_length(feed: Column) -> Column:
    """Length a value vector of ``feed`` must have."""
    return (
        F.when(feed == config.REALIZED, F.lit(VECTOR_LENGTH[config.REALIZED]))
        .when(feed == config.FORECAST, F.lit(VECTOR_LENGTH[config.FORECAST]))
    )


def parse_responses(responses: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``rows`` (the ValueRows array, NULL when absent) and ``status``.

    ``status`` is ``null_body``, ``bad_json`` (not valid JSON) or ``ok``; a
    valid document of another shape is ``ok`` without rows. ``partitions``
    deals the responses to that many partitions before parsing, which pays off
    for a table that Spark reads as one split; by default they stay as read.
    """
    framed = F.concat(F.lit('{"body":'), F.col("body"), F.lit(f',"{AFTER_BODY}":true}}'))
    doc = F.from_json(framed, RESPONSE_SCHEMA)
    # The optimizer copies a projected expression into every filter pushed
    # below it (the status check, the non-empty check it infers for the
    # explode, the quarantine reason), which would parse each body several
    # times. Producing the document through a one-element generator makes it
    # a column that no filter can be pushed beneath, so each body is parsed once.
    dealt = responses.repartition(partitions) if partitions else responses
    parsed = dealt.select("*", F.inline(F.array(F.struct(doc.alias("_doc")))))
    status = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col(f"_doc.{AFTER_BODY}").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select(
        *[c for c in responses.columns if c != "body"],
        status.alias("status"),
        F.col("_doc.body.ResponseData.ValueRows").alias("rows"),
    )


def value_rows(responses: DataFrame, value_field: str | None = None) -> DataFrame:
    """One row per value row of every parseable response, in document order.

    Columns: ``response_id, row_no`` (from 1), ``zone, feed, day, df, tf,
    n_values, values`` (DOUBLE) and ``datetime`` (wall-clock, NULL when DF or TF
    does not parse). A value is the field ``value_field`` of its object, by
    default the first field, whatever its name.
    """
    return value_rows_parsed(parse_responses(responses), value_field)


def value_rows_parsed(parsed: DataFrame, value_field: str | None = None) -> DataFrame:
    """:func:`value_rows` from responses already passed through :func:`parse_responses`."""
    values = first_fields(F.col("vr.V")) if value_field is None else named_fields(F.col("vr.V"), value_field)
    exploded = parsed.where(F.col("status") == "ok").select(
        "response_id", "zone", "feed", "day", F.posexplode("rows").alias("pos", "vr")
    )
    return exploded.select(
        "response_id",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        "zone",
        "feed",
        "day",
        F.col("vr.DF").alias("df"),
        F.col("vr.TF").alias("tf"),
        F.coalesce(F.array_size("vr.V"), F.lit(0)).cast("int").alias("n_values"),
        values.alias("values"),
        parse_day_time(F.col("vr.DF"), F.col("vr.TF")).alias("datetime"),
    )


def position_columns(values: Column, feed: Column) -> list[Column]:
    """The 14 fuel columns of the union of both feeds, filled from the vector by feed."""
    realized = feed == config.REALIZED
    forecast = feed == config.FORECAST
    out = [F.when(forecast, F.get(values, 0)).alias("gesamt")]
    for i, name in enumerate(config.REALIZED_COLUMNS):
        expr = F.when(realized, F.get(values, i))
        if name in config.FORECAST_COLUMNS:
            expr = expr.when(forecast, F.get(values, config.FORECAST_COLUMNS.index(name)))
        out.append(expr.alias(name))
    return out


def wide_value_rows(rows: DataFrame) -> DataFrame:
    """Value rows of usable length as one wide row each, for both feeds at once.

    Realized rows (13 values) fill the 13 fuel columns and leave ``gesamt``
    NULL; forecast rows (3 values) fill ``gesamt, wind, pv`` and leave the rest
    NULL. This is the stacked hourly table of both feeds, built in a single
    projection instead of a union of two scans.
    """
    usable = rows.where(F.col("n_values") == expected_length(F.col("feed")))
    return usable.select(
        "response_id", "row_no", "zone", "feed", "day", "datetime",
        *position_columns(F.col("values"), F.col("feed")),
    )


def hourly_rows(
    responses: DataFrame,
    feed: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    with_year: bool = False,
) -> DataFrame:
    """Wide hourly table of one feed for responses whose day lies in [start, end].

    Every matching response counts, refetches included; rows whose time does
    not parse are kept with a NULL ``datetime``. Columns: ``response_id,
    row_no, zone[, year], datetime`` and the feed's fuel columns.
    """
    selected = responses.where(F.col("feed") == feed)
    if start is not None:
        selected = selected.where(F.col("day") >= F.lit(start))
    if end is not None:
        selected = selected.where(F.col("day") <= F.lit(end))
    wide = wide_value_rows(value_rows(selected))
    keys = ["response_id", "row_no", "zone"]
    if with_year:
        keys.append(F.year("day").cast("int").alias("year"))
    return wide.select(*keys, "datetime", *feed_columns(feed))
