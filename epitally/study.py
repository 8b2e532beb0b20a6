"""The study period covered by loads and reports."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Study:
    """A study period with inclusive bounds.

    Daily feeds are bounded by date. Influenza-like illness (ILI) is published by epiweek and has separate
    bounds, so its last week may start after ``last_day``.
    """

    first_day: date
    last_day: date
    first_epiweek: int
    last_epiweek: int

    def __post_init__(self) -> None:
        if self.first_day > self.last_day or self.first_epiweek > self.last_epiweek:
            raise ValueError(f"A study cannot end before it starts: {self}")

    def covers_day(self, date_col: str) -> Column:
        """Return a predicate that checks whether ``date_col`` is within the study period."""
        return col(date_col).between(lit(self.first_day), lit(self.last_day))

    def covers_date_text(self, raw_date_col: str) -> Column:
        """Return the ``covers_day`` predicate for unparsed date strings, allowing Parquet predicate pushdown.

        It is exact for strings that start with a valid date. Other strings may pass and still need parsing.
        """
        exclusive_end = self.last_day + timedelta(days=1)
        return (col(raw_date_col) >= self.first_day.isoformat()) & (
            col(raw_date_col) < exclusive_end.isoformat()
        )

    def covers_epiweek(self, epiweek: str | Column) -> Column:
        """Return a predicate that checks whether ``epiweek`` is in range, without validating the week number."""
        column = col(epiweek) if isinstance(epiweek, str) else epiweek
        return column.between(self.first_epiweek, self.last_epiweek)


# The default period: the first three years of the COVID-19 pandemic.
STUDY = Study(
    date(2020, 3, 1), date(2023, 3, 1), first_epiweek=202010, last_epiweek=202310
)
