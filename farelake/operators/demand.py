"""Daily pickup counts per zone, the base time series for the demand reports and models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from farelake.operators.conform import pickup_date, pickup_zone
from farelake.runtime import materialize


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one `pickup_date` row per day from `start_date` to `end_date`, inclusive."""
    return expr(
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS pickup_date"
    )


class DailyDemand:
    """Trip counts per zone and day, computed once so later steps scale only with zones and days."""

    def __init__(self, trips: DataFrame):
        grouped = trips.groupBy(pickup_zone(), pickup_date())
        self.counts = materialize(grouped.agg(count("*").alias("trips")))

    def active_days(self) -> DataFrame:
        """Return each distinct `pickup_date` with a pickup in any zone."""
        return self.counts.select("pickup_date").distinct()

    def between(
        self, start_date: date, end_date: date, zones: DataFrame | None = None
    ) -> DataFrame:
        """Return zero-filled daily `trips` over an inclusive range for `zones` (default: all)."""
        zones = (
            (self.counts if zones is None else zones).select("pulocationid").distinct()
        )
        date_spine_df = zones.select(
            "pulocationid", explode_date_range(start_date, end_date)
        )
        return date_spine_df.join(self.counts, date_spine_df.columns, "left").fillna(
            0, "trips"
        )

    def gap_free(self) -> DataFrame:
        """Return zero-filled daily counts from the earliest to the latest pickup date."""
        start_date, end_date = self.counts.selectExpr(
            "min(pickup_date)", "max(pickup_date)"
        ).first()
        return self.counts if start_date is None else self.between(start_date, end_date)

    def with_weather(self, daily_weather_df: DataFrame) -> DataFrame:
        """Return counts for every zone and active day, left-joined to the daily weather."""
        active_days_df = self.active_days().join(
            daily_weather_df, "pickup_date", "left"
        )
        return self.gap_free().join(active_days_df, "pickup_date")
