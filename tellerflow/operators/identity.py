"""Finding people who are on file under several customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.session import checkpoint_root

PHONE_DIGITS = 10


def contacts(customers: DataFrame) -> DataFrame:
    """Distinct ``customer_id`` and ``contact``: e-mail addresses without case, phones by their last ten digits."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+\z", ""))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    found = F.array(F.when(email != "", F.concat(F.lit("email "), email)), F.concat(F.lit("phone "), phone))
    return (customers.where(F.col("customer_id").isNotNull())
            .select("customer_id", F.explode(F.array_compact(found)).alias("contact")).distinct())


def smallest_linked(members: DataFrame, member: str, group: str) -> DataFrame:
    """Each ``member`` with ``root``, the smallest member that shared groups lead to, however long the chain.

    In each turn a member takes the smallest root among those it shares a group with, then that
    root's own root, which doubles the length of chain that is bridged.  Groups pass on one
    value each, never pairs of their members.  Each turn is written to the checkpoint folder.
    """
    checkpoint_root(members.sparkSession)
    members = members.select(member, group).distinct().checkpoint()
    roots = members.groupBy(member).agg(F.col(member).alias("root"))
    while True:
        lowest = members.join(roots, member).groupBy(group).agg(F.min("root").alias("near"))
        near = members.join(lowest, group).groupBy(member).agg(F.min("near").alias("near"))
        step = roots.join(near, member).select(member, F.col("root").alias("was"), F.least("root", "near").alias("root"))
        jump = step.select(F.col(member).alias("root"), F.col("root").alias("further"))
        moved = step.join(jump, "root", "left").select(member, "was", F.least("root", "further").alias("root")).checkpoint()
        roots = moved.select(member, "root")
        if moved.where("root <> was").isEmpty():
            return roots


def customer_identities(customers: DataFrame) -> DataFrame:
    """Every customer id with ``person_id``, the smallest id of the same person, and how many ids that person has.

    Customers who ever shared an e-mail address or a phone number are one person, and so are those
    linked through other customers.
    """
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    people = ids.join(smallest_linked(contacts(customers), "customer_id", "contact"), "customer_id", "left") \
        .select("customer_id", F.coalesce("root", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids_in_group"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "ids_in_group")
