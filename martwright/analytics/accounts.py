"""User history (SCD Type 2) and duplicate account detection, based on all versions of the user records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    length,
    lit,
    nullif,
    struct,
)

from martwright.functions.text import clean_string
from martwright.model import SHOP
from martwright.operators.as_of import as_of_join
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import latest_versions
from martwright.operators.running import (
    NextValue,
    PreviousValue,
    OrderedGroups,
    PrecedingSum,
)
from martwright.plans.cleaning import clean_rows

USERS = SHOP.tables["dim_users"]
TRACKED_COLUMNS = ["email", "city", "state", "country"]
PLACEHOLDER_EMAIL = USERS.default_of("email")


def build_user_history(raw_users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 user dimension, starting a new version whenever any of ``TRACKED_COLUMNS`` changes."""
    valid_users = raw_users.select(USERS.deciding_columns).dropna(
        subset=["id", "created_at"]
    )
    snapshots = clean_rows(USERS, latest_versions(valid_users, ["id", "created_at"]))
    snapshots = snapshots.select(
        "user_id", *TRACKED_COLUMNS, col("created_at_utc").alias("valid_from")
    )
    versions = (
        OrderedGroups.of(snapshots, ["user_id"], ["valid_from"])
        .with_running(before=PreviousValue(struct(*TRACKED_COLUMNS)))
        .where(~struct(*TRACKED_COLUMNS).eqNullSafe(col("before")))
        .with_running(
            earlier=PrecedingSum(lit(1)), valid_to=NextValue(col("valid_from"))
        )
    )
    return versions.rows.select(
        "user_id",
        (col("earlier") + 1).cast("int").alias("version_no"),
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def join_order_locations(orders: DataFrame, user_history: DataFrame) -> DataFrame:
    """Join each order to the user's location as of the time the order was placed."""
    return as_of_join(
        orders.select("order_id", "user_id", "created_at_utc"),
        user_history.select(
            "user_id", "version_no", "city", "state", "country", "valid_from"
        ),
        "user_id",
        row_order=("created_at_utc", "order_id"),
        history_order=("valid_from", "version_no"),
    ).drop("valid_from")


def cluster_accounts(raw_users: DataFrame) -> DataFrame:
    """Cluster accounts by shared email or address, returning each account's cluster ID (minimum user ID) and size."""
    accounts = raw_users.withColumnRenamed("id", "user_id").dropna(subset="user_id")
    match_keys = _build_match_keys(accounts)
    # Linking each account to the minimum user ID per match key yields the same components as linking all pairs.
    id_bounds = match_keys.groupBy("trait").agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last")
    )
    edges = lookup_join(
        match_keys, id_bounds.where(col("first") != col("last")), "trait", "inner"
    ).select("user_id", "first")
    components = connected_components(edges).toDF("user_id", "cluster_id")

    cluster_sizes = components.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    clustered_accounts = (
        accounts.select("user_id").distinct().join(components, "user_id", "left")
    )
    clustered_accounts = clustered_accounts.withColumn(
        "cluster_id", coalesce("cluster_id", "user_id")
    )
    return lookup_join(clustered_accounts, cluster_sizes, "cluster_id").fillna(
        1, ["cluster_size"]
    )


def _build_match_keys(accounts: DataFrame) -> DataFrame:
    """Build email and address match keys per account. The street is length-prefixed to avoid key collisions."""
    email, street, postal_code = (
        clean_string(name, lower=True)
        for name in ("email", "street_address", "postal_code")
    )
    email_key = concat(lit("mail:"), nullif(email, lit(PLACEHOLDER_EMAIL)))
    address_key = concat(length(street).cast("string"), lit(":"), street, postal_code)
    return accounts.select(
        "user_id", explode(array(email_key, address_key)).alias("trait")
    ).dropna()
