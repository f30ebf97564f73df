"""Job result types and the job cancellation exception."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from quadlake.plans.runs.history import SOURCE_NAMES


class JobCancelled(Exception):
    """Raised when a job's input is invalid. Nothing was committed, and other jobs may still run."""


@dataclass(frozen=True)
class SourceStatus:
    """A data source that a job used, and the UTC time at which its data was last updated."""

    name: str
    updated_at: datetime

    def __post_init__(self) -> None:
        if self.name not in SOURCE_NAMES:
            raise ValueError(
                f"Unknown data source {self.name!r}; known are {SOURCE_NAMES}"
            )
        if self.updated_at.utcoffset():
            raise ValueError(
                f"The time of {self.name} is not in UTC: {self.updated_at}"
            )


@dataclass(frozen=True)
class JobResult:
    """A finished job's source statuses, row count per table and number of quarantined rows."""

    statuses: tuple[SourceStatus, ...]
    rows: Mapping[str, int]
    quarantined: int = 0
