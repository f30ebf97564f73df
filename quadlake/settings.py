"""Job configuration. All timestamps are naive datetimes in UTC."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class MediaRules:
    """Rules for selecting the institution's video data.

    Attributes:
        apps: Player applications whose events are included.
        category_root: Root of the category tree that maps media to courses.
        default_mark: Initial watermark, used when the target table is empty.
    """

    apps: tuple[str, ...] = (
        "https://video.campus.example/app",
        "https://player.mediahost.example/app",
    )
    category_root: str = "Campus_LMS"
    default_mark: datetime = datetime(2020, 3, 1)

    @property
    def course_prefix(self) -> str:
        """The category path prefix that precedes a course ID."""
        return f"{self.category_root}>site>channels>"


@dataclass(frozen=True)
class Settings:
    """Settings for a single application run.

    Attributes:
        run_time: Cutoff time. Loads read data that arrived by then and count only complete days.
        write_csv: Also export refreshed tables as CSV.
        require_complete: Abort a catalog refresh if course or account data is incomplete.
        media: Rules for the video job.
        root_account: The account under which all courses are listed.
    """

    run_time: datetime
    write_csv: bool = False
    require_complete: bool = False
    media: MediaRules = field(default_factory=MediaRules)
    root_account: int = 1


# Queries report as of this time unless given other settings.
DEFAULTS = Settings(run_time=datetime(2020, 4, 30, 6))

# Default run times for queries that replay incremental loads.
DEFAULT_LOAD_TIMES = (
    datetime(2020, 3, 20, 6),
    datetime(2020, 4, 10, 6),
    DEFAULTS.run_time,
)


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    if timestamp.tzinfo is None:
        return timestamp
    return timestamp.astimezone(timezone.utc).replace(tzinfo=None)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(timezone.utc))


def start_of_day(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the start of its UTC day."""
    return as_utc(timestamp).replace(hour=0, minute=0, second=0, microsecond=0)
