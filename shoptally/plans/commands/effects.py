"""Convert accepted commands into changes to the shop's tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from shoptally.functions.commerce import line_total, signed_quantity
from shoptally.functions.dates import add_duration
from shoptally.model import vocabulary as terms
from shoptally.operators.groups import last_per_key, union_all
from shoptally.plans.commands.calls import ARRIVAL_ORDER, correlation_id
from shoptally.plans.commands.cancellation import with_units_returned
from shoptally.plans.commands.creation import with_creation_outcomes
from shoptally.plans.commands.payments import SETTLED
from shoptally.plans.commands.stock import move_stock
from shoptally.plans.history.audit import AUDIT, build_audit_append
from shoptally.plans.integration.events import build_events
from shoptally.session import run_concurrently
from shoptally.settings import actor
from shoptally.sources.changes import Append, Change, Upsert
from shoptally.sources.shop import Shop, conform_to_schema


@dataclass(frozen=True)
class Decisions:
    """Command decisions for one batch, with None for command types the batch doesn't handle.

    `turned_away` holds commands rejected before evaluation, with the reason in `outcome`. `basic`
    mode writes no status history, events or idempotency keys. Payments never write them.
    """

    creations: DataFrame | None
    payments: DataFrame | None
    cancellations: DataFrame | None
    returned_lines: DataFrame | None
    turned_away: Sequence[DataFrame]
    basic: bool

    def outcomes(self) -> DataFrame:
        """Return all commands with their input columns and the results for the command log."""
        outcomes = [
            commands.withColumn("accepted", lit(False)) for commands in self.turned_away
        ]
        if self.creations is not None:
            outcomes.append(with_creation_outcomes(self.creations, self.basic))
        if self.payments is not None:
            outcomes.append(self.payments)
        if self.cancellations is not None:
            outcomes.append(
                with_units_returned(self.cancellations, self.returned_lines)
            )
        return union_all(outcomes)


class ChangeBuilder:
    """Turns `Decisions` into table changes."""

    def __init__(self, shop: Shop, decisions: Decisions):
        self._shop = shop
        self._decisions = decisions
        self._basic = decisions.basic
        self.order_writes = _build_order_writes(decisions, actor(shop.spark))

    def publish(self, audited: bool) -> None:
        has_creations = self._decisions.creations is not None
        affects_stock = has_creations or self._decisions.cancellations is not None
        table_builders = {
            "sales_order": (True, self._orders),
            "order_item": (has_creations, self._order_items),
            "payment": (self._decisions.payments is not None, self._payments),
            "stock_movement": (affects_stock, self._stock_movements),
            "order_status_history": (
                affects_stock and not self._basic,
                self._status_history,
            ),
            "outbox_event": (affects_stock and not self._basic, self._events),
            "idempotency_ledger": (
                has_creations and not self._basic,
                self._request_keys,
            ),
            AUDIT: (audited, self._audit_trail),
        }
        changes = {
            table: build
            for table, (enabled, build) in table_builders.items()
            if enabled
        }
        steps = {"tables": lambda: self._shop.publish(changes)}
        run_concurrently(
            steps | {"stock": self._move_stock} if affects_stock else steps
        )

    def _numbered(self, rows: DataFrame, table: str, *tiebreakers: str) -> DataFrame:
        return conform_to_schema(
            self._shop.ids.assign(rows, table, ["command_id", *tiebreakers]), table
        )

    def _orders(self) -> Change:
        if self._decisions.payments is None and self._decisions.cancellations is None:
            return Append(self.order_writes.select("order_id", "after.*"))
        writes = self.order_writes.select("order_id", *ARRIVAL_ORDER, "after")
        latest_writes = last_per_key(writes, ["order_id"], ARRIVAL_ORDER)
        return Upsert(latest_writes.select("order_id", "after.*"), ["order_id"])

    def _reserved_lines(self) -> DataFrame:
        created = self._decisions.creations.filter("accepted")
        return created.select("order_id", *ARRIVAL_ORDER, inline("lines"))

    def _order_items(self) -> Change:
        items = self._numbered(self._reserved_lines(), "order_item", "line_number")
        if (
            "order_item" in self._shop
            and "line_total" in self._shop["order_item"].columns
        ):
            items = items.withColumn("line_total", line_total())
        return Append(items)

    def _payments(self) -> Change:
        accepted = self._decisions.payments.filter("accepted")
        return Append(
            self._numbered(
                accepted.selectExpr("*", "requested_at AS paid_at"), "payment"
            )
        )

    def _movements(self) -> DataFrame:
        def build_movements(
            lines: DataFrame, movement_type: str, sort_column: str, reason: Column
        ) -> DataFrame:
            return lines.select(
                *ARRIVAL_ORDER,
                col(sort_column).alias("place"),
                "product_id",
                "order_id",
                lit(movement_type).alias("movement_type"),
                "quantity",
                col("requested_at").alias("occurred_at"),
                reason.alias("reason"),
            )

        movements = []
        if self._decisions.creations is not None:
            reason = (
                terms.BASIC_RESERVATION_REASON
                if self._basic
                else terms.RESERVATION_REASON
            )
            reserved = self._reserved_lines()
            movements.append(
                build_movements(reserved, terms.STOCK_OUT, "line_number", lit(reason))
            )
        if (returned := self._decisions.returned_lines) is not None:
            reason = concat_ws("", lit(terms.CANCELLATION_REASON_PREFIX), "reason")
            movements.append(
                build_movements(returned, terms.STOCK_IN, "order_item_id", reason)
            )
        return union_all(movements)

    def _stock_movements(self) -> Change:
        return Append(self._numbered(self._movements(), "stock_movement", "place"))

    def _move_stock(self) -> None:
        move_stock(self._shop, self._movements().withColumn("units", signed_quantity()))

    def _announced_writes(self) -> DataFrame:
        return self.order_writes.filter(isnotnull("event_type"))

    def _status_history(self) -> Change:
        transitions = self._announced_writes().selectExpr(
            "*", "before.status AS from_status", "after.status AS to_status"
        )
        return Append(self._numbered(transitions, "order_status_history"))

    def _events(self) -> Change:
        order_events = self._announced_writes().selectExpr(
            "*", "after.tenant_id", "after.customer_id", "requested_at AS occurred_at"
        )
        return Append(conform_to_schema(build_events(order_events), "outbox_event"))

    def _audit_trail(self) -> Change:
        # Each order is written at most twice, and its audit ids preserve the write order.
        return build_audit_append(
            self._shop, self.order_writes, ["order_id"], ARRIVAL_ORDER
        )

    def _request_keys(self) -> Change:
        ledger_entries = self._decisions.creations.filter("accepted").withColumns(
            {
                "operation": lit(terms.CREATE_ORDER),
                "resource_id": col("order_id"),
                "created_at": col("requested_at"),
                "expires_at": add_duration("requested_at", terms.IDEMPOTENCY_KEY_TTL),
            }
        )
        return Append(conform_to_schema(ledger_entries, "idempotency_ledger"))


def _build_order_writes(decisions: Decisions, changed_by: str) -> DataFrame:
    """Return every order write with its `before` and `after` row images and event type, if any."""
    writes = []

    def add_writes(commands: DataFrame, **columns: Column) -> None:
        aliased_columns = (column.alias(name) for name, column in columns.items())
        writes.append(commands.select(*ARRIVAL_ORDER, "order_id", *aliased_columns))

    stored_order = col("stored")
    if decisions.creations is not None:
        new_order = struct(
            col("home").alias("tenant_id"),
            "customer_id",
            col("requested_at").alias("order_date"),
            lit(terms.PENDING).alias("status"),
            zeroifnull("discount_amount").alias("discount_amount"),
            lit(None).cast("string").alias("notes"),
        )
        add_writes(
            decisions.creations.filter("accepted"),
            before=when(lit(False), new_order),
            after=new_order,
            event_type=lit(terms.ORDER_CREATED),
            reason=lit(terms.CREATION_REASON),
        )
    if decisions.payments is not None:
        add_writes(
            decisions.payments.filter(col("outcome") == SETTLED),
            before=stored_order,
            after=stored_order.withField("status", lit(terms.PAID)),
        )
    if decisions.cancellations is not None:
        add_writes(
            decisions.cancellations.filter("accepted"),
            before=stored_order.withField("status", col("from_status")),
            after=stored_order.withField("status", lit(terms.CANCELLED)),
            event_type=lit(terms.ORDER_CANCELLED),
            reason=col("reason"),
        )
    return union_all(writes).withColumns(
        {
            "changed_at": col("requested_at"),
            "changed_by": lit(changed_by),
            "correlation_id": correlation_id(),
        }
    )
