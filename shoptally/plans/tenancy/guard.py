"""Write guard that blocks cross-tenant writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from shoptally.errors import ErrorCode
from shoptally.functions.commerce import first_matching_result
from shoptally.model.vocabulary import CREATE_ORDER
from shoptally.sources.changes import Replace
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop

ALLOWED = "ALLOWED"


def guard_writes(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Add a `verdict`: ALLOWED only if `session_tenant_id` is active and equals `tenant_id`."""
    session_tenants = tenants.selectExpr(
        "tenant_id AS session_tenant_id", "is_active AS _is_open"
    )
    verdict = first_matching_result(
        (isnull("session_tenant_id"), "NO_SESSION"),
        (expr("_is_open IS NOT TRUE"), ErrorCode.TENANT_NOT_ACTIVE),
        (col("tenant_id") == col("session_tenant_id"), ALLOWED),
        otherwise="BLOCKED",
    )
    joined = df.join(session_tenants, "session_tenant_id", "left")
    return joined.select(*df.columns, verdict.alias("verdict"))


def run_tenant_write_guard(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish allowed create-order commands by tenant and quarantine the unauthorised ones."""
    shop = Shop(spark, data_dir).branch(target)
    commands = shop["order_command"].filter(col("operation") == CREATE_ORDER).distinct()
    validated = materialize(guard_writes(commands, shop["tenant"]))
    is_allowed = col("verdict") == ALLOWED
    shop.publish(
        {
            "allowed_command": Replace(
                validated.filter(is_allowed).drop("verdict"), "tenant_id"
            ),
            "command_quarantine": Replace(validated.filter(~is_allowed)),
        }
    )
    return validated.select("command_id", "session_tenant_id", "tenant_id", "verdict")
