"""Entity resolution: find duplicate customer accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from shoptally.functions.text import normalise_text
from shoptally.operators.components import connected_components
from shoptally.operators.groups import lookup_join
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop


def duplicate_customer_groups(customers: DataFrame) -> DataFrame:
    """Group accounts within a tenant that are transitively linked by email or document number.

    Each shared value is represented by its anchor, the lowest customer id with that value. An
    account whose two values have different anchors adds an edge between them. A value shared by
    millions of accounts is therefore a single graph node, and no account pairs are generated.
    """
    match_values = array(normalise_text("email"), normalise_text("document_number"))
    match_key = ["tenant_id", "kind", "value"]
    identifiers = customers.select(
        "customer_id", "tenant_id", posexplode(match_values).alias("kind", "value")
    ).filter(col("value") != "")
    shared_identifiers = (
        identifiers.groupBy(match_key)
        .agg(F.min("customer_id").alias("anchor"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    customer_anchors = materialize(
        lookup_join(identifiers, shared_identifiers, match_key, "inner")
        .groupBy("customer_id", "tenant_id")
        .agg(F.min("anchor").alias("a"), F.max("anchor").alias("b"))
    )
    edges = customer_anchors.filter(col("a") != col("b")).selectExpr(
        "tenant_id AS scope", "a", "b"
    )
    components = connected_components(edges.distinct()).withColumnRenamed("node", "a")
    members = materialize(
        lookup_join(customer_anchors, components, ["a"]).select(
            "customer_id", "tenant_id", coalesce("component", "a").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner").drop("component")


def run_duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate accounts within each tenant by shared email or document number."""
    return duplicate_customer_groups(Shop(spark, data_dir)["shop_customer"])
