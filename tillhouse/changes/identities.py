"""Identity resolution for person ids that belong to the same buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources.scratch import materialize


def with_canonical_persons(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each account's person id with its canonical id from :func:`resolve_identity_groups`."""
    id_mapping = (
        resolve_identity_groups(customers, updates)
        .where(f"canonical_id != {PERSON_KEY}")
        .select(PERSON_KEY, "canonical_id")
    )
    accounts = salted_join(customers, id_mapping, [PERSON_KEY], ["customer_id"], "left")
    return accounts.withColumn(PERSON_KEY, coalesce("canonical_id", PERSON_KEY)).select(
        *customers.columns
    )


def resolve_identity_groups(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each person id with its canonical id (the smallest in its group) and the group's size.

    Ids that have ever shared an account are linked transitively. Most ids have no links; these
    singletons skip the connected components search and the join to the group totals.
    """
    links = materialize(_build_account_person_links(customers, updates))
    members = find_connected_components(links.select(PERSON_KEY, "first_holder")).toDF(
        PERSON_KEY, "canonical_id"
    )
    roots = members.selectExpr(
        f"canonical_id AS {PERSON_KEY}", "canonical_id"
    ).distinct()
    # Attribute each account to its smallest person id to avoid double counting within a group.
    persons = materialize(
        links.groupBy(PERSON_KEY)
        .agg(expr(f"count_if({PERSON_KEY} = first_holder) AS accounts"))
        .join(members.union(roots), PERSON_KEY, "left")
    )
    linked = persons.where("canonical_id IS NOT NULL")
    group_sizes = linked.groupBy("canonical_id").agg(
        count("*").alias("group_persons"), F.sum("accounts").alias("group_accounts")
    )
    singletons = persons.where("canonical_id IS NULL").select(
        PERSON_KEY, PERSON_KEY, lit(1), "accounts"
    )
    return (
        salted_join(linked, group_sizes, ["canonical_id"], [PERSON_KEY])
        .select(PERSON_KEY, *group_sizes.columns)
        .union(singletons)
    )


def _build_account_person_links(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per (account, person id) pair, with the account's smallest person id as ``first_holder``.

    Linking each id to ``first_holder`` gives the same components as linking all pairs, with one edge per id.
    Accounts without updates have only the person id from their raw row, so they skip the aggregation.
    """
    updates = updates.select("customer_id", PERSON_KEY).dropna()
    updated_keys = updates.select(
        "customer_id", lit(True).alias("is_updated")
    ).distinct()
    accounts = materialize(
        customers.select("customer_id", PERSON_KEY)
        .dropna()
        .join(updated_keys, "customer_id", "left")
    )
    pairs = accounts.where("is_updated").drop("is_updated").union(updates).distinct()
    min_person_ids = pairs.groupBy("customer_id").agg(
        F.min(PERSON_KEY).alias("first_holder")
    )
    updated_links = salted_join(
        pairs, min_person_ids, ["customer_id"], [PERSON_KEY]
    ).select(PERSON_KEY, "first_holder")
    return updated_links.union(
        accounts.where("is_updated IS NULL").select(PERSON_KEY, PERSON_KEY)
    )
