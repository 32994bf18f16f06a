"""Process a batch of commands and publish all resulting changes as one edition.

Each outcome is written to `command_log` in the same edition as its changes, and logged commands
are skipped. This gives exactly-once processing across job reruns and duplicate deliveries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptally.model.tables import TABLES
from shoptally.model.vocabulary import (
    CANCEL_ORDER,
    CREATE_ORDER,
    OPERATIONS,
    REGISTER_PAYMENT,
)
from shoptally.operators.narrowing import IdFilter
from shoptally.plans.commands.cancellation import decide_cancellations, returned_lines
from shoptally.plans.commands.creation import REPLAYED, decide_creations
from shoptally.plans.commands.effects import Decisions, ChangeBuilder
from shoptally.plans.commands.payments import (
    decide_payments,
    get_payable_orders,
    reject_payments_after_cancellation,
)
from shoptally.plans.commands.stock import revert_stock_advances
from shoptally.plans.tenancy.guard import ALLOWED, guard_writes
from shoptally.session import run_concurrently
from shoptally.sources.changes import Append, Change
from shoptally.sources.scratch import materialize
from shoptally.sources.shop import Shop, conform_to_schema

COMMAND_LOG = "command_log"
REJECTED_COMMANDS = "refused_command"

# The tables for which each operation generates new ids.
_GENERATED_ID_TABLES = {
    CREATE_ORDER: (
        "sales_order",
        "order_item",
        "stock_movement",
        "order_status_history",
    ),
    REGISTER_PAYMENT: ("payment",),
    CANCEL_ORDER: ("stock_movement", "order_status_history"),
}


@dataclass(frozen=True)
class ProcessingRules:
    """Options that control which commands a job processes, and how.

    `operation` restricts the job to one operation; if unset, unknown operations are rejected.
    `basic` creates orders without tenants, idempotency keys, history or events. `guarded` restricts
    every command, including payments, to its session's tenant. `audited` records each order write
    in the audit trail.
    """

    operation: str | None = None
    basic: bool = False
    guarded: bool = False
    audited: bool = False

    @property
    def operations(self) -> Sequence[str]:
        return [self.operation] if self.operation else OPERATIONS


def apply_commands(
    shop: Shop, commands: DataFrame, rules: ProcessingRules
) -> DataFrame:
    """Process the commands that aren't logged yet and publish their changes atomically.

    Returns every order write with its `before` and `after` images.
    """
    with shop.one_edition():
        revert_stock_advances(shop, rules.operations)
        decisions = run_concurrently(
            {
                "decisions": lambda: _decide_commands(
                    shop, get_pending_commands(shop, commands, rules), rules
                ),
                "ids in use": lambda: _prefetch_max_ids(shop, rules.operations),
            }
        )["decisions"]
        change_builder = ChangeBuilder(shop, decisions)
        run_concurrently(
            {
                "effects": lambda: change_builder.publish(rules.audited),
                "log": lambda: shop.publish(_build_log_changes(decisions.outcomes())),
            }
        )
    return change_builder.order_writes


def apply_commands_by_operation(
    shop: Shop, operations: Sequence[str], audited: bool = False
) -> None:
    """Process the command feed one operation at a time, each seeing the earlier ones' results.

    Clients can't have known about orders created by this feed, so new orders get ids that no
    command references. Each operation is published as a separate edition, and an interrupted run
    resumes with the pending commands.
    """
    commands = shop["order_command"]
    shop.ids.keep_clear_of(commands, "sales_order")
    _prefetch_max_ids(shop, operations)
    for operation in operations:
        apply_commands(shop, commands, ProcessingRules(operation, audited=audited))


def get_pending_commands(
    shop: Shop, commands: DataFrame, rules: ProcessingRules
) -> DataFrame:
    """Return the deduplicated commands that haven't been processed yet."""
    if rules.operation:
        commands = commands.filter(col("operation") == rules.operation)
    pending = shop.unseen(
        commands.distinct(), ["command_id"], COMMAND_LOG, dated_by="requested_at"
    )
    return materialize(
        guard_writes(pending, shop["tenant"]) if rules.guarded else pending
    )


def _prefetch_max_ids(shop: Shop, operations: Sequence[str]) -> None:
    """Fetch, in one pass, the max id of every table that these operations insert into."""
    shop.ids.last(
        *{
            table
            for operation in operations
            for table in _GENERATED_ID_TABLES[operation]
        }
    )


def _decide_commands(
    shop: Shop, commands: DataFrame, rules: ProcessingRules
) -> Decisions:
    """Evaluate a mixed batch in operation dependency order, matching sequential execution.

    An order can only be paid or cancelled in a later batch than its creation, once the client
    knows its id, so payments and cancellations never depend on creations. Payment outcomes are
    valid until the order is cancelled, and a cancellation depends only on earlier payments.
    Creations are evaluated last and see returned stock from the time each cancellation arrived.
    """
    rejected = []
    if rules.guarded:
        is_allowed = col("verdict") == ALLOWED
        rejected.append(
            commands.filter(~is_allowed).withColumnRenamed("verdict", "outcome")
        )
        commands = commands.filter(is_allowed).drop("verdict")
    if not rules.operation:
        unknown = commands.filter(~col("operation").isin(*OPERATIONS))
        rejected.append(unknown.withColumn("outcome", lit("UNKNOWN_OPERATION")))

    def filter_by_operation(operation: str) -> DataFrame:
        return commands.filter(col("operation") == operation)

    creations = payments = cancellations = returned_items = None
    order_filter = (
        None if rules.operation == CREATE_ORDER else IdFilter.of(commands, "order_id")
    )
    if REGISTER_PAYMENT in rules.operations:
        payable_orders = get_payable_orders(shop, order_filter)
        payments = decide_payments(
            filter_by_operation(REGISTER_PAYMENT), payable_orders, rules.guarded
        )
    if CANCEL_ORDER in rules.operations:
        orders = order_filter(shop["sales_order"])
        cancellations = decide_cancellations(
            filter_by_operation(CANCEL_ORDER), orders, payments
        )
        if payments is not None:
            payments = reject_payments_after_cancellation(payments, cancellations)
        returned_items = materialize(
            returned_lines(cancellations, order_filter(shop["order_item"]))
        )
    if CREATE_ORDER in rules.operations:
        creations = decide_creations(
            filter_by_operation(CREATE_ORDER), shop, rules.basic, returned_items
        )
    return Decisions(
        creations, payments, cancellations, returned_items, rejected, rules.basic
    )


def _build_log_changes(outcomes: DataFrame) -> dict[str, Change]:
    """Build the appends that log every command and quarantine the full rows of rejected ones."""
    rejected = outcomes.filter(~col("accepted") & (col("outcome") != REPLAYED))
    return {
        COMMAND_LOG: Append(conform_to_schema(outcomes, COMMAND_LOG)),
        REJECTED_COMMANDS: Append(
            rejected.select(*TABLES["order_command"].columns, "outcome")
        ),
    }
