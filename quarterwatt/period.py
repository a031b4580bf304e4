"""The time range that a job processes."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from quarterwatt.functions.clock import as_utc, timestamp_literal


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. ``None`` means unbounded, and naive datetimes are treated as UTC."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if self.start and self.end and as_utc(self.start) > as_utc(self.end):
            raise ValueError(
                f"The period starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def looking_back(
        cls, reference_date: datetime | None = None, history_days: int | None = None
    ) -> "Period":
        """Return the last ``history_days`` (default: all history) up to ``reference_date`` (default: now)."""
        if history_days is not None and history_days <= 0:
            raise ValueError(f"history_days must be at least 1, not {history_days}")
        end = as_utc(reference_date or datetime.now(UTC))
        return cls(end - timedelta(days=history_days) if history_days else None, end)

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse two slash-separated ISO timestamps, such as ``2025-12-01/2025-12-16``. Either may be omitted."""
        start, end = text.split("/")
        return cls(
            *(
                datetime.fromisoformat(bound) if bound else None
                for bound in (start, end)
            )
        )

    def __str__(self) -> str:
        return "/".join(
            bound.isoformat() if bound else "" for bound in (self.start, self.end)
        )

    def contains(self, time_col: str) -> Column:
        """Return a range filter on ``time_col`` that supports predicate pushdown."""
        predicate = lit(True)
        if self.start:
            predicate &= col(time_col) >= timestamp_literal(self.start)
        if self.end:
            predicate &= col(time_col) <= timestamp_literal(self.end)
        return predicate


ALL_HISTORY = Period()
