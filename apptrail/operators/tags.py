"""Base tags per member: role, location and the school types their links reach.

Parents reach school types through their students' schools, teachers through their own schools,
and members of type 3 through both. The link table is deduplicated per kind before the joins, so
repeated links change nothing; each path is a chain of equi-joins whose last hop (school to type)
is a small fixed-size table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISITOR, PARENT, TEACHER, BOTH = 0, 1, 2, 3


def _links(school_links: DataFrame, kind: str, src: str, dst: str) -> DataFrame:
    return (
        school_links.filter(F.col("link_kind") == kind)
        .select(F.col("from_id").alias(src), F.col("to_id").alias(dst))
        .distinct()
    )


def user_base_tags(members: DataFrame, school_links: DataFrame) -> DataFrame:
    """One row per member with an area and a known role; members of types 1-3 who reach no school
    type drop out. ``school_type`` is the smallest type reached, ``school_types`` all of them."""
    people = members.filter(
        F.col("area").isNotNull() & (F.col("area") != "") & F.col("user_type").isin(VISITOR, PARENT, TEACHER, BOTH)
    ).select("user_id", "user_type", "province", "city", "area")
    school_type = _links(school_links, "school_type", "school_id", "type_id")
    via_children = (
        _links(school_links, "parent_student", "user_id", "student_id")
        .join(_links(school_links, "student_school", "student_id", "school_id"), "student_id")
        .join(school_type, "school_id")
        .select("user_id", "type_id", F.array(F.lit(PARENT), F.lit(BOTH)).alias("roles"))
    )
    via_schools = (
        _links(school_links, "teacher_school", "user_id", "school_id")
        .join(school_type, "school_id")
        .select("user_id", "type_id", F.array(F.lit(TEACHER), F.lit(BOTH)).alias("roles"))
    )
    reached = (
        via_children.unionByName(via_schools)
        .join(people.select("user_id", "user_type"), "user_id")
        .filter(F.array_contains("roles", F.col("user_type")))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("type_id")).alias("school_types"))
    )
    visitors = people.filter(F.col("user_type") == VISITOR).select("user_id", F.array(F.lit("0")).alias("school_types"))
    types = reached.unionByName(visitors)
    return people.join(types, "user_id").select(
        "user_id", "user_type", "province", "city", "area",
        F.element_at("school_types", 1).alias("school_type"), "school_types",
    )
