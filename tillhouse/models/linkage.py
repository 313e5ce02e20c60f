"""Record linkage for accounts that have no person ID.

The retention mart counts all such accounts as one buyer. This module resolves each to either a likely
person or its own synthetic ID.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.places import fold_name
from tillhouse.functions.times import seconds_between
from tillhouse.models.quality import ModelResult
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.ordered import OrderedGroups, max_before, row_number
from tillhouse.schemas import PERSON_KEY
from tillhouse.sources.scratch import materialize

_EVIDENCE_COLUMNS = ["matched_on", "gap_band", "crowd_band"]
_NUM_FOLDS = 5


def link_accounts(
    customers: DataFrame, orders: DataFrame, min_confidence: float = 0.5
) -> ModelResult:
    """Link anonymous accounts to known persons, returning one row per anonymous account with any match evidence.

    An account's candidates are the identified accounts whose first order is nearest in time to its
    own, one blocked by city and one by zip prefix. Identified accounts get candidates the same way
    and serve as labelled data to estimate match precision by blocking key, time gap and block size.
    An anonymous account is linked to its best candidate if that ``confidence`` is at least
    ``min_confidence``.

    ``resolved_id`` is the linked person ID or, if there is no match, the account ID prefixed with ``account:``.

    Precision and recall come from five-fold cross-validation on identified accounts: each fold is linked using
    confidences from the other four. Recall is measured over accounts whose person has at least one other account.
    """
    accounts = materialize(_prepare_accounts(customers, orders))
    fold = when(
        isnotnull(PERSON_KEY), pmod(xxhash64("customer_id"), lit(_NUM_FOLDS))
    ).otherwise(-1)
    candidates = materialize(_find_candidates(accounts).withColumn("fold", fold))
    fold_counts = candidates.groupBy(*_EVIDENCE_COLUMNS, "fold").agg(
        count(PERSON_KEY).alias("tried"),
        expr(f"count_if(candidate = {PERSON_KEY}) AS correct"),
    )
    num_trials, num_correct = (
        F.sum(name).over(Window.partitionBy(*_EVIDENCE_COLUMNS)) - col(name)
        for name in ("tried", "correct")
    )
    # Smooth with a pseudocount of two failures so that rarely observed evidence cannot get full confidence.
    confidences = materialize(
        fold_counts.select(
            *_EVIDENCE_COLUMNS,
            "fold",
            (num_correct / (num_trials + 2)).alias("confidence"),
        )
    )
    links = materialize(
        candidates.join(
            confidences.where(col("confidence") >= min_confidence),
            [*_EVIDENCE_COLUMNS, "fold"],
        )
        .groupBy("customer_id", PERSON_KEY)
        .agg(
            expr("max(struct(confidence, matched_on, candidate, gap_seconds)) AS best")
        )
        .select("customer_id", PERSON_KEY, "best.*")
    )
    anonymous_accounts = customers.where(isnull(PERSON_KEY)).select("customer_id")
    predictions = anonymous_accounts.join(
        links.where(isnull(PERSON_KEY)), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "candidate AS linked_person",
        "coalesce(candidate, concat('account:', customer_id)) AS resolved_id",
        "matched_on",
        "gap_seconds",
        "confidence",
    )
    num_linked, num_evaluated, num_correct = links.selectExpr(
        f"count_if({PERSON_KEY} IS NULL)",
        f"count({PERSON_KEY})",
        f"count_if(candidate = {PERSON_KEY})",
    ).first()
    num_linkable = (
        accounts.dropna(subset=PERSON_KEY)
        .groupBy(PERSON_KEY)
        .count()
        .where("count > 1")
        .agg(F.sum("count"))
        .first()[0]
    )
    metrics = {
        "linked_accounts": num_linked,
        "held_out_precision": num_correct / num_evaluated if num_evaluated else None,
        "held_out_recall": num_correct / num_linkable if num_linkable else None,
    }
    return ModelResult(predictions, metrics)


def with_resolved_persons(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Fill null person IDs in ``customers`` with the ``resolved_id`` from :func:`link_accounts`."""
    resolved = customers.join(
        links.select("customer_id", "resolved_id"), "customer_id", "left"
    )
    return resolved.withColumn(PERSON_KEY, coalesce(PERSON_KEY, "resolved_id")).select(
        *customers.columns
    )


def _prepare_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return accounts that have an order, with normalized city, zip prefix and first order time in epoch seconds."""
    address_cols = ["customer_state", "customer_city"]
    distinct_cities = (
        customers.where("trim(customer_city) != ''").select(*address_cols).distinct()
    )
    city_lookup = materialize(
        distinct_cities.withColumn(
            "city", concat_ws("\n", *map(fold_name, address_cols))
        )
    )
    first_orders = (
        orders.groupBy("customer_id")
        .agg(F.min("order_purchase_timestamp").alias("ordered_at"))
        .dropna()
    )
    return (
        null_safe_join(customers, city_lookup, address_cols, "left")
        .join(first_orders, "customer_id")
        .withColumn("epoch", expr("TIMESTAMP_NTZ '1970-01-01'"))
        .withColumn("second", seconds_between("epoch", "ordered_at").cast("long"))
        .selectExpr(
            "customer_id",
            PERSON_KEY,
            "city",
            "CAST(customer_zip_code_prefix AS STRING) AS zip",
            "second",
        )
    )


def _find_candidates(accounts: DataFrame) -> DataFrame:
    """Find each account's nearest identified neighbour in time per blocking key, with bucketed gap and block size.

    Each block (city or zip prefix) is scanned forwards and backwards in time, carrying the last identified
    account. Each account is therefore compared with two neighbours instead of the whole block.
    """
    scan_rows = (
        accounts.unpivot(
            ["customer_id", PERSON_KEY, "second"],
            ["city", "zip"],
            "matched_on",
            "place",
        )
        .where("place IS NOT NULL")
        .withColumn("direction", expr("explode(array(1, -1))"))
        .selectExpr(
            "matched_on",
            "place",
            "direction",
            "second * direction AS time",
            "customer_id",
            PERSON_KEY,
        )
    )
    identified_account = when(isnotnull(PERSON_KEY), struct("time", PERSON_KEY))
    neighbours = OrderedGroups.of(
        scan_rows, ["matched_on", "place", "direction"], ["time", "customer_id"]
    ).with_columns(passed=row_number(), neighbour=max_before(identified_account))
    candidate_expr = (
        f"struct(time - neighbour.time AS gap, neighbour.{PERSON_KEY} AS person)"
    )
    nearest = neighbours.rows.groupBy("customer_id", PERSON_KEY, "matched_on").agg(
        expr(f"min({candidate_expr}) FILTER (WHERE neighbour IS NOT NULL) AS nearest"),
        F.sum("passed").alias("crowd"),
    )
    return nearest.where("nearest IS NOT NULL").selectExpr(
        "customer_id",
        PERSON_KEY,
        "matched_on",
        "nearest.person AS candidate",
        "nearest.gap AS gap_seconds",
        "floor(log(4, 1 + nearest.gap)) AS gap_band",
        "floor(log2(crowd)) AS crowd_band",
    )
