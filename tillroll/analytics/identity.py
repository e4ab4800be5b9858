"""Rule-based identity resolution: group the accounts that belong to the same person.

Accounts that share a match key are linked to the lowest account id for that key rather than pairwise. This keeps
them connected with one edge per account, regardless of how many share the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, when

from tillroll.functions.text import normalize_text
from tillroll.model import CONTACT_COLUMNS
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_parent
from tillroll.operators.reshape import melt
from tillroll.runtime.scratch import materialize
from tillroll.runtime.sizing import ensure_size_known


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each account's `person_id` and `n_accounts`: the lowest id and the size of its connected component.

    Accounts match on email, or on first name, last name and country, ignoring case and surrounding spaces.
    """
    normalized = customers.withColumns(
        {column: normalize_text(column) for column in CONTACT_COLUMNS}
    )
    has_name_and_country = expr(
        "first_name != '' AND last_name != '' AND country_id IS NOT NULL"
    )
    match_keys = {
        "email": [when(col("email").contains("@"), array("email"))],
        "name": [
            when(
                has_name_and_country,
                array("first_name", "last_name", col("country_id").cast("string")),
            )
        ],
    }
    edges = anchor_links(
        melt(normalized, match_keys, ["kind", "key"], keep=["customer_id"]).where(
            "key IS NOT NULL"
        )
    )
    members = materialize(
        connected_components(edges.select("customer_id", "anchor")).toDF(
            "customer_id", "component"
        )
    )
    identities = members.groupBy("component").agg(
        F.min("customer_id").alias("person_id"), count("*").alias("n_accounts")
    )
    return customers.join(
        join_parent(members, identities, "component"), "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "coalesce(person_id, customer_id) AS person_id",
        "coalesce(n_accounts, 1) AS n_accounts",
    )


def anchor_links(match_keys: DataFrame) -> DataFrame:
    """Link each account to its `anchor`, the lowest account id with the same match key.

    Expects `customer_id`, `kind` and `key` columns. Each edge includes `n_accounts`, the number sharing the key.
    """
    match_keys = ensure_size_known(match_keys)
    anchors = match_keys.groupBy("kind", "key").agg(
        F.min("customer_id").alias("anchor"), count("*").alias("n_accounts")
    )
    matches = join_parent(
        match_keys, ensure_size_known(anchors.where("n_accounts > 1")), ["kind", "key"]
    )
    return materialize(matches.where("customer_id != anchor"))
