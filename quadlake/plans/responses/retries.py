"""Retry policies for page requests. Attempts are counted per page."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadlake.sources.pages import PAGE_KEY, STATUS_OK, is_usable


@dataclass(frozen=True)
class RetryRule:
    """Maximum attempts per page and the retryable statuses (None means any status)."""

    limit: int
    statuses: tuple[int, ...] | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """Per-source retry rules, exposed as expressions over rows with a ``source`` column."""

    default: RetryRule
    by_source: Mapping[str, RetryRule] = field(default_factory=dict)

    @classmethod
    def standard(cls, attempts: int = 3) -> RetryPolicy:
        """Build a policy allowing ``attempts`` attempts per page, plus one for activity and audit.

        Rejections from the activity service are permanent, so only its server errors (HTTP 500)
        and malformed bodies are retried.
        """
        by_source = {
            "activity": RetryRule(attempts + 1, (STATUS_OK, 500)),
            "audit": RetryRule(attempts + 1),
        }
        return cls(RetryRule(attempts), by_source)

    def limit(self) -> Column:
        """Return the source's attempt limit."""
        return self._per_source(lambda rule: F.lit(rule.limit))

    def statuses(self) -> Column:
        """Return the source's retryable statuses, or null if every status is retryable."""
        return self._per_source(
            lambda rule: F.lit(None if rule.statuses is None else list(rule.statuses))
        ).cast("array<int>")

    def decision(self, attempts: Column, last_status: Column) -> Column:
        """Classify a page without a usable response as refused, exhausted or retry."""
        return (
            F.when(~F.array_contains(self.statuses(), last_status), "refused")
            .when(attempts >= self.limit(), "exhausted")
            .otherwise("retry")
        )

    def _per_source(self, to_column: Callable[[RetryRule], Column]) -> Column:
        expr = to_column(self.default)
        for source, rule in self.by_source.items():
            expr = F.when(F.col("source") == source, to_column(rule)).otherwise(expr)
        return expr


STANDARD_POLICY = RetryPolicy.standard()


def failing_pages(log: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return pages without a usable response, with the retry decision and remaining attempts."""
    classified = log.select(
        *PAGE_KEY, "response_id", "status", is_usable().alias("usable")
    )
    pages = classified.groupBy(*PAGE_KEY).agg(
        F.bool_or("usable").alias("succeeded"),
        F.count_distinct("response_id").alias("attempts"),
        F.max_by("status", "response_id").alias("last_status"),
    )
    attempts_left = F.when(
        F.col("decision") == "retry", policy.limit() - F.col("attempts")
    ).otherwise(0)
    return (
        pages.filter(~F.col("succeeded"))
        .drop("succeeded")
        .withColumn(
            "decision", policy.decision(F.col("attempts"), F.col("last_status"))
        )
        .withColumn("attempts_left", attempts_left)
    )
