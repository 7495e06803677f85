"""Entity resolution: group customer IDs that belong to the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    row_number,
    size,
    trim,
)

from tablegate.functions.text import named
from tablegate.joins import salted_join
from tablegate.operators.graph import connected_components

# A contact shared by more customers than this is treated as a placeholder, such as a switchboard, and ignored.
MAX_CUSTOMERS_PER_CONTACT = 20


def group_customers(
    df: DataFrame,
    key_col: str,
    email_col: str,
    phone_col: str,
    max_customers: int = MAX_CUSTOMERS_PER_CONTACT,
) -> DataFrame:
    """Group non-null keys that are transitively connected by shared email addresses or phone numbers.

    Returns each key with its ``group_index`` (the smallest key in the group) and ``group_size``. Before
    matching, email addresses are trimmed and lowercased, and phone numbers are stripped of non-digits.
    """
    customers = df.where(named(key_col).isNotNull()).select(
        named(key_col).alias("node"),
        lower(trim(named(email_col))).alias("email"),
        regexp_replace(named(phone_col), "[^0-9]", "").alias("phone"),
    )
    members = connected_components(_build_contact_edges(customers, max_customers))
    group_sizes = members.groupBy("root").agg((count("*") + 1).alias("size"))
    linked_customers = salted_join(members, group_sizes, "root", "inner").unionByName(
        group_sizes.withColumn("node", col("root"))
    )
    return (
        customers.select("node")
        .distinct()
        .join(linked_customers, "node", "left")
        .select(
            col("node").alias(key_col),
            coalesce("root", "node").alias("group_index"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def _build_contact_edges(customers: DataFrame, max_customers: int) -> DataFrame:
    """Connect customers sharing a non-placeholder contact to the smallest key among them, avoiding all-pairs edges.

    ``max_customers + 1`` rows are enough to detect a placeholder, so no task emits more than that per contact.
    """
    contacts = (
        customers.unpivot("node", ["email", "phone"], "kind", "contact")
        .where("contact <> ''")
        .distinct()
    )
    return (
        contacts.withColumn(
            "place",
            row_number().over(Window.partitionBy("kind", "contact").orderBy("node")),
        )
        .where(col("place") <= max_customers + 1)
        .groupBy("kind", "contact")
        .agg(collect_list("node").alias("holders"))
        .where(size("holders").between(2, max_customers))
        .select(array_min("holders"), explode("holders"))
    )
