"""A calendar of job run dates, with previous and next date lookups."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, map_from_arrays, try_element_at


@dataclass(frozen=True)
class Calendar:
    """Run dates in ascending order. Adjacent entries count as consecutive, regardless of the gap in days."""

    dates: tuple[date, ...]

    @classmethod
    def of(
        cls, df: DataFrame, date_column: Column | str = "snapshot_date"
    ) -> "Calendar":
        """Build a calendar from the distinct dates. Collects at most one row per day, regardless of table size."""
        return cls(
            tuple(sorted(row[0] for row in df.select(date_column).distinct().collect()))
        )

    def previous(self, date_column: Column | str) -> Column:
        """Return the previous run date, or null for the first."""
        return _lookup_by_date(date_column, self.dates[1:], self.dates[:-1])

    def following(self, date_column: Column | str) -> Column:
        """Return the next run date, or null for the last."""
        return _lookup_by_date(date_column, self.dates[:-1], self.dates[1:])


def _lookup_by_date(
    date_column: Column | str, keys: tuple[date, ...], values: tuple[date, ...]
) -> Column:
    mapping = map_from_arrays(
        *(lit(list(dates)).cast("array<date>") for dates in (keys, values))
    )
    return try_element_at(mapping, date_column)
