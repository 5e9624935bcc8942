"""Access queries: role and permission sets and the access report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import access as A
from ledgerline.sources import read_table


def role_permission_sets(spark: SparkSession, location: str) -> DataFrame:
    """The sorted, distinct permissions of each role."""
    return A.role_permission_sets(read_table(spark, location, "role_permissions"))


def actor_role_sets(spark: SparkSession, location: str) -> DataFrame:
    """The sorted, distinct roles assigned to each actor, unknown roles included."""
    return A.actor_role_sets(read_table(spark, location, "actor_roles"))


def role_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Distinct actor and role pairs whose role is defined by a grant (the access report)."""
    return A.role_assignments(read_table(spark, location, "actor_roles"),
                              read_table(spark, location, "role_permissions"))


ROLE_PERMISSION_SETS_SQL = """
SELECT role_name, list_sort(list(DISTINCT permission)) AS permissions FROM role_permissions GROUP BY role_name
"""

ACTOR_ROLE_SETS_SQL = """
SELECT actor, list_sort(list(DISTINCT role_name)) AS roles FROM actor_roles GROUP BY actor
"""

ROLE_ASSIGNMENTS_SQL = """
SELECT DISTINCT actor, role_name FROM actor_roles
WHERE role_name IN (SELECT role_name FROM role_permissions)
"""
