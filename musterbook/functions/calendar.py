"""Column expressions over a table's snapshot or upload dates.

There is at most one snapshot and one upload per day, so the date list stays small regardless of
table size.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, date_add, expr, get, size


class Calendar:
    """A sorted, zero-indexed list of dates."""

    def __init__(self, dates: Iterable[date]):
        self.dates = sorted(dates)
        date_literals = ", ".join(f"'{day.isoformat()}'" for day in self.dates)
        self._array = expr(f"CAST(array({date_literals}) AS array<date>)")

    def position(self, day: Column) -> Column:
        return (array_position(self._array, day) - 1).cast("int")

    def date_at(self, position: Column) -> Column:
        """Return the date at ``position``, or null if it is out of bounds."""
        return get(self._array, position)

    def count_before(self, day: Column) -> Column:
        """Count the dates strictly before ``day``."""
        return size(F.filter(self._array, lambda d: d < day))

    def latest_until(self, day: Column) -> Column:
        """Return the latest date on or before ``day``, or null if there is none."""
        return self.date_at(self.count_before(date_add(day, 1)) - 1)
