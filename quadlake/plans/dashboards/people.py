"""Student and teacher counts by course, term and account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadlake.operators.combine import skew_join, join_aggregates
from quadlake.operators.hierarchy import Hierarchy
from quadlake.plans.catalog.courses import is_available
from quadlake.plans.catalog.enrollments import STUDENT, TEACHER, is_active
from quadlake.plans.catalog.usage import aggregate_course_usage
from quadlake.session import scratch_table, run_concurrently

ACCOUNT_TERM_KEY = ["account_id", "term_id"]


def count_distinct_students(students: DataFrame, *key_cols: str) -> DataFrame:
    """Count distinct students, grouped by ``key_cols``."""
    return students.groupBy(*key_cols).agg(
        F.count_distinct("user_id").alias("students")
    )


def compute_roster_counts(
    courses: DataFrame, terms: DataFrame, enrollments: DataFrame
) -> DataFrame:
    """Compute roster and section counts for courses in ``terms`` that have students or teachers."""
    rosters = enrollments.groupBy("course_id").agg(
        F.bool_or(F.col("role_type").isin(STUDENT, TEACHER)).alias("taught"),
        F.count("*").alias("enrollments"),
        F.count_distinct(F.when(is_active(STUDENT), F.col("user_id"))).alias(
            "students"
        ),
        F.count_distinct(F.when(is_active(TEACHER), F.col("user_id"))).alias(
            "teachers"
        ),
        F.count_distinct("section_id").alias("sections"),
    )
    return (
        skew_join(courses, terms.select("term_id"), ["term_id"], "left_semi")
        .join(rosters.filter("taught"), "course_id")
        .select(
            *(
                "course_id",
                "term_id",
                "enrollments",
                "students",
                "teachers",
                "sections",
            ),
            F.try_divide("students", "teachers").alias("students_per_teacher"),
        )
    )


def compute_course_load_distribution(
    courses: DataFrame, students: DataFrame
) -> DataFrame:
    """Count students by term, number of courses and number of unavailable courses."""
    term_courses = courses.select(
        "course_id", "term_id", is_available().alias("available")
    ).dropna()
    student_courses = skew_join(students, term_courses, ["course_id"]).distinct()
    course_loads = student_courses.groupBy("term_id", "user_id").agg(
        F.count("*").alias("courses"),
        F.count_if(~F.col("available")).alias("unavailable_courses"),
    )
    return course_loads.groupBy("term_id", "courses", "unavailable_courses").agg(
        F.count("*").alias("students")
    )


def aggregate_by_account_term(
    courses: DataFrame,
    accounts: DataFrame,
    terms: DataFrame,
    students: DataFrame,
    usage: DataFrame,
) -> DataFrame:
    """Aggregate course counts, availability, distinct students and activity by account and term."""
    course_dim = courses.select(
        "course_id", *ACCOUNT_TERM_KEY, is_available().alias("available")
    ).dropna()
    course_totals = (
        join_aggregates(course_dim, ["course_id"], aggregate_course_usage(usage))
        .groupBy(ACCOUNT_TERM_KEY)
        .agg(
            F.count("*").alias("courses"),
            F.count_if("available").alias("available_courses"),
            F.sum("views").alias("views"),
            F.sum("participations").alias("participations"),
        )
    )
    student_counts = count_distinct_students(
        skew_join(students, course_dim, ["course_id"]), *ACCOUNT_TERM_KEY
    )
    summary = join_aggregates(course_totals, ACCOUNT_TERM_KEY, student_counts)
    for entity, dim_df in (("account", accounts), ("term", terms)):
        names = dim_df.select(f"{entity}_id", F.col("name").alias(f"{entity}_name"))
        summary = skew_join(summary, names, [f"{entity}_id"], "left")
    return summary.select(
        *ACCOUNT_TERM_KEY,
        *("account_name", "term_name", "courses", "available_courses"),
        (F.col("available_courses") / F.col("courses")).alias("available_share"),
        *("students", "views", "participations"),
    )


def roll_up_account_hierarchy(
    accounts: DataFrame, courses: DataFrame, students: DataFrame
) -> DataFrame:
    """Count courses and distinct students for each account, including its descendants.

    Only counts are propagated through the tree, so course and student rows do not fan out with
    its depth.
    """
    tree = Hierarchy(accounts.select("account_id", "parent_id").toDF("node", "parent"))
    course_nodes = scratch_table(
        courses.select("course_id", F.col("account_id").alias("node")).dropna()
    )
    course_counts = course_nodes.groupBy("node").agg(F.count("*").alias("own_courses"))
    nodes = join_aggregates(tree.units, ["node"], course_counts)
    unit_counts = nodes.groupBy("unit").agg(
        F.count("*").alias("subtree_accounts"),
        F.sum("own_courses").alias("subtree_courses"),
    )
    members = skew_join(
        students, skew_join(course_nodes, tree.units, ["node"]), ["course_id"]
    )
    totals = run_concurrently(
        accounts.sparkSession,
        lambda: tree.sums_above(
            unit_counts.select("unit", F.col("subtree_accounts").alias("above"))
        ),
        lambda: tree.sums_below(unit_counts),
        lambda: tree.distinct_below(members.filter(F.isnotnull("user_id")), "user_id"),
    )
    return join_aggregates(nodes, ["unit"], *totals).select(
        F.col("node").alias("account_id"),
        (F.col("above") - 1).alias("ancestors"),
        *("subtree_accounts", "own_courses", "subtree_courses"),
        F.col("count").alias("subtree_students"),
    )
