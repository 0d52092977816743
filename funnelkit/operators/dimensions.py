"""Small dimension tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped to every executor instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast when it has at most max_rows rows.

    The count is checked first; a larger table is returned unmarked and joins with a
    shuffle (AQE may still broadcast it if its runtime size turns out small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def weather_by_date(weather: DataFrame) -> DataFrame:
    """One weather row per date; the feed's rows of one date are copies."""
    return weather.dropDuplicates(["date"])
