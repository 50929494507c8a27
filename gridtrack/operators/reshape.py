"""Wide-to-long reshaping, stacking of ragged tables and labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrack import config
from gridtrack.functions.recode import recode_grid_fuel


def unpivot_fuels(wide: DataFrame, ids: tuple[str, ...] = ("response_id", "row_no", "feed", "datetime")) -> DataFrame:
    """One row per wide hourly row and fuel its feed carries; NULL values are kept.

    Realized rows give 13 fuels, forecast rows 3; the fuel set is chosen per row
    in one generator, so the input is read once and no row is made only to be
    filtered away.
    """
    def pairs(fuels: tuple[str, ...]):
        return F.array(*[
            F.struct(F.lit(f).alias("fuel"), F.col(config.fuel_column(f)).cast("double").alias("value"))
            for f in fuels
        ])

    fuels = F.when(F.col("feed") == config.REALIZED, pairs(config.REALIZED_FUELS)).when(
        F.col("feed") == config.FORECAST, pairs(config.FORECAST_FUELS)
    )
    return wide.select(*ids, F.inline(fuels))


def recode_fuels(long: DataFrame) -> DataFrame:
    """Add ``technology`` to unpivoted grid fuels."""
    cols = [c for c in long.columns if c != "value"]
    return long.select(*cols, recode_grid_fuel(F.col("fuel")).alias("technology"), "value")


def union_ragged(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack two tables by column name; columns one side lacks are NULL there."""
    return first.unionByName(second, allowMissingColumns=True)


def tag(df: DataFrame, **labels: str) -> DataFrame:
    """Set constant label columns, overwriting any existing ones."""
    return df.withColumns({name: F.lit(value) for name, value in labels.items()})
