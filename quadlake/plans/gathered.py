"""Staging tables derived from a folder of landed tables and shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quadlake import model
from quadlake.plans.catalog import (
    accounts,
    courses,
    enrollments,
    publication,
    terms,
    usage,
)
from quadlake.plans.media import items, links, starts
from quadlake.plans.tools import meetings, placements
from quadlake.session import materialize, run_concurrently
from quadlake.settings import DEFAULTS, Settings
from quadlake.sources.landed import is_landed, read_landed, repartition_for_parsing


class StagingTables:
    """Unvalidated staging tables for one landing folder.

    Properties are lazy DataFrames, except ``placements``, ``course_meetings`` and ``meetings``.
    ``inputs`` override the landed tables of the same name and may come from any source.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._inputs = dict(inputs or {})

    def landed(self, table: str) -> DataFrame:
        """Return an input table. Its files are listed once, so all readers see the same rows."""
        if table not in self._inputs:
            raw_df = read_landed(self.spark, self.folder, table)
            self._inputs.setdefault(table, repartition_for_parsing(raw_df, table))
        return self._inputs[table]

    def has(self, table: str) -> bool:
        """Return whether an optional input table exists."""
        return table in self._inputs or is_landed(self.spark, self.folder, table)

    def with_inputs(self, **inputs: DataFrame) -> StagingTables:
        """Return a new instance with the given input tables overridden."""
        return StagingTables(
            self.spark, self.folder, self.settings, self._inputs | inputs
        )

    def reusing(self, *names: str) -> StagingTables:
        """Materialize the named properties so that downstream queries don't reparse the pages."""
        tasks = [lambda df=getattr(self, name): materialize(df) for name in names]
        vars(self).update(zip(names, run_concurrently(self.spark, *tasks)))
        return self

    def rows_for(self, table: model.Table) -> DataFrame:
        """Return the staged rows for a reporting table, without any columns added by jobs."""
        return getattr(self, _TABLE_TO_PROPERTY[table.name])

    @property
    def log(self) -> DataFrame:
        """The landed response log, with one row per request attempt."""
        return self.landed("response_log")

    @cached_property
    def terms(self) -> DataFrame:
        """The configured terms, parsed into typed columns."""
        return terms.parse_terms(self.landed("term_objects"))

    @cached_property
    def course_records(self) -> DataFrame:
        """All records from the course listing, before deduplication."""
        return courses.course_records(self.log)

    @cached_property
    def courses(self) -> DataFrame:
        """The latest record for each course that has students."""
        return courses.get_latest_courses(self.course_records)

    @cached_property
    def publications(self) -> DataFrame:
        """Each course's latest publication event in the audit log."""
        return publication.get_latest_publications(self.log)

    @cached_property
    def dated_courses(self) -> DataFrame:
        """Courses with their publication timestamps."""
        stored_dates = publication.get_stored_publication_dates(
            self.landed("stored_courses")
        )
        return publication.with_published_at(
            self.courses, stored_dates, self.publications
        )

    @cached_property
    def fetched_accounts(self) -> DataFrame:
        """All fetched accounts, each with its parent."""
        return accounts.fetched_accounts(self.log)

    @cached_property
    def accounts(self) -> DataFrame:
        """Accounts referenced by at least one course."""
        return accounts.filter_referenced_accounts(self.courses, self.fetched_accounts)

    @cached_property
    def enrollment_records(self) -> DataFrame:
        """All records from the enrollment pages, before deduplication."""
        return enrollments.enrollment_records(self.log)

    @cached_property
    def enrollments(self) -> DataFrame:
        """The latest record for each enrollment."""
        return enrollments.get_latest_enrollments(self.enrollment_records)

    @cached_property
    def students(self) -> DataFrame:
        """The course and user of each active student enrollment."""
        records = enrollments.enrollment_records(self.log, with_sections=False)
        return enrollments.get_active_students(
            enrollments.get_latest_enrollments(records)
        )

    @cached_property
    def sections(self) -> DataFrame:
        """Sections from the enrollment records, with their student information system (SIS) IDs."""
        latest_sections = enrollments.get_latest_sections(self.enrollment_records)
        return enrollments.with_sis_ids(latest_sections, self.landed("section_dim"))

    @cached_property
    def activity_pages(self) -> DataFrame:
        """Parsed activity pages."""
        return usage.activity_pages(self.log)

    @cached_property
    def usage_records(self) -> DataFrame:
        """All daily usage records from the activity pages, before deduplication."""
        return usage.usage_records(self.activity_pages)

    @cached_property
    def usage(self) -> DataFrame:
        """Deduplicated daily views and participations."""
        return usage.deduplicate_daily_usage(self.usage_records)

    @cached_property
    def starts(self) -> DataFrame:
        """All video starts, with no time filter."""
        return starts.video_starts(self.landed("media_events"), self.settings.media)

    @cached_property
    def counted_starts(self) -> DataFrame:
        """Video starts after the default watermark and before the run date."""
        load_window = (self.settings.media.default_mark, self.settings.run_time)
        events = starts.prune_to_load_window(self.landed("media_events"), *load_window)
        return starts.video_starts(
            events.filter(starts.is_in_load_window(*load_window)), self.settings.media
        )

    @cached_property
    def hourly(self) -> DataFrame:
        """``counted_starts`` aggregated by course and hour."""
        return starts.count_hourly_starts(self.counted_starts)

    @cached_property
    def media(self) -> DataFrame:
        """One row per media item."""
        return items.deduplicate_entries(self.landed("media_entries"))

    @cached_property
    def category_paths(self) -> DataFrame:
        """One row per category path of each delivered media entry."""
        return links.category_paths(self.landed("media_entries"), self.settings.media)

    @cached_property
    def link_records(self) -> DataFrame:
        """One media-course link per category path with a valid course ID."""
        return links.link_records(self.category_paths).select(*model.LINK.key)

    @cached_property
    def links(self) -> DataFrame:
        """Deduplicated links between media and courses."""
        return self.link_records.distinct()

    @cached_property
    def covered_courses(self) -> DataFrame:
        """Courses in scope for the tool report."""
        return placements.covered_courses(
            self.course_records,
            self.landed("term_objects"),
            self.landed("extra_courses"),
        )

    @cached_property
    def tool_tabs(self) -> DataFrame:
        """External tool tabs across all courses."""
        return placements.tool_tabs(self.log)

    @cached_property
    def placed_tools(self) -> DataFrame:
        """Tool placements without IDs, which avoids a sort when IDs aren't needed."""
        tool_types = self.landed("tool_types")
        return placements.placed_tools(self.covered_courses, self.tool_tabs, tool_types)

    @cached_property
    def placements(self) -> DataFrame:
        """Visible tabs of supported tools in covered courses, with placement IDs assigned."""
        return placements.assign_placement_ids(self.placed_tools)

    @cached_property
    def meeting_pages(self) -> DataFrame:
        """Parsed meeting history pages."""
        return meetings.meeting_pages(self.log)

    @cached_property
    def course_meetings(self) -> DataFrame:
        """One row per listed meeting and course."""
        self.reusing("placed_tools", "meeting_pages")
        return meetings.course_meetings(self.placed_tools, self.meeting_pages)

    @cached_property
    def meetings(self) -> DataFrame:
        """One numbered row per listed meeting and placement."""
        placements_df, pages_df = run_concurrently(
            self.spark, lambda: self.placements, lambda: materialize(self.meeting_pages)
        )
        return meetings.build_meeting_records(placements_df, pages_df)


_TABLE_TO_PROPERTY = {
    model.TERM.name: "terms",
    model.ACCOUNT.name: "accounts",
    model.COURSE.name: "courses",
    model.SECTION.name: "sections",
    model.ENROLLMENT.name: "enrollments",
    model.USAGE.name: "usage",
    model.MEDIA.name: "media",
    model.LINK.name: "links",
    model.HOURLY.name: "hourly",
}
