"""Sequential Python reference implementation of order processing, to verify the set-based jobs."""

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import timedelta
from decimal import Decimal

from tests.support.exports import read_rows

ACCEPTED_OUTCOMES = {"CREATED", "PARTIAL", "SETTLED", "CANCELLED"}


def read_sorted_requests(export_dir: str, operation: str | None = None) -> list[dict]:
    requests_by_id = {
        request["command_id"]: request
        for request in read_rows(export_dir, "order_command")
    }
    requests = [
        request
        for request in requests_by_id.values()
        if operation in (None, request["operation"])
    ]
    return sorted(
        requests, key=lambda request: (request["requested_at"], request["command_id"])
    )


class ReferenceProcessor:
    """Process requests against an export. Each handler applies one and returns its outcome."""

    def __init__(self, export_dir: str):
        self._folder = export_dir
        self.tenants = {
            t["tenant_id"] for t in read_rows(export_dir, "tenant") if t["is_active"]
        }
        customers = read_rows(export_dir, "shop_customer")
        self.homes = {
            c["customer_id"]: c["tenant_id"] for c in customers if c["is_active"]
        }
        self.products = {
            product["product_id"]: product
            for product in read_rows(export_dir, "product")
        }
        self.orders = {
            order["order_id"]: order for order in read_rows(export_dir, "sales_order")
        }
        ledger = read_rows(export_dir, "idempotency_ledger")
        self.keys = {(row["tenant_id"], row["idempotency_key"]): row for row in ledger}
        self.lines = defaultdict(list)
        self.gross = Counter()
        for line in read_rows(export_dir, "order_item"):
            self.lines[line["order_id"]].append(line)
            self.gross[line["order_id"]] += line["quantity"] * line["unit_price"]
        self.paid = Counter()
        for payment in read_rows(export_dir, "payment"):
            self.paid[payment["order_id"]] += payment["amount"]

    @property
    def stock(self) -> dict[int, int]:
        return {
            product_id: product["stock_quantity"]
            for product_id, product in self.products.items()
        }

    def work_off(
        self, handler: Callable[[dict], str], operation: str | None = None
    ) -> dict:
        return {
            request["command_id"]: handler(request)
            for request in read_sorted_requests(self._folder, operation)
        }

    def total(self, request: dict) -> Decimal:
        gross = sum(
            line["quantity"] * self.products[line["product_id"]]["unit_price"]
            for line in request["order_lines"]
        )
        return gross - (request["discount_amount"] or 0)

    def create_basic(self, request: dict) -> str:
        lines = request["order_lines"] or []
        if _has_malformed_lines(lines):
            return "MALFORMED"
        if request["customer_id"] not in self.homes:
            return "50001"
        if not lines:
            return "50002"
        if (request["discount_amount"] or 0) < 0:
            return "50003"
        if not all(self._can_supply(line) for line in lines):
            return "50004"
        self._move_stock(lines, -1)
        return "CREATED"

    def create(self, request: dict) -> str:
        lines = request["order_lines"] or []
        tenant_id = request["tenant_id"]
        key = (tenant_id, request["idempotency_key"])
        if None in (*key, request["request_hash"]) or _has_malformed_lines(lines):
            return "MALFORMED"
        ledger_entry = self.keys.get(key)
        if (
            ledger_entry
            and _references_order(ledger_entry)
            and ledger_entry["expires_at"] > request["requested_at"]
        ):
            return (
                "REPLAYED"
                if ledger_entry["request_hash"] == request["request_hash"]
                else "52001"
            )
        if self.homes.get(request["customer_id"]) != tenant_id:
            return "52002"
        if not lines:
            return "52003"
        if not all(self._can_supply(line, tenant_id) for line in lines):
            return "52004"
        if (request["discount_amount"] or 0) < 0:
            return "50003"
        if ledger_entry:
            return "KEY_TAKEN"
        self._move_stock(lines, -1)
        self.keys[key] = request | {
            "expires_at": request["requested_at"] + timedelta(hours=24)
        }
        return "CREATED"

    def pay(self, request: dict) -> str:
        order_id = request["order_id"]
        amount = request["amount"]
        order = self.orders.get(order_id)
        lines = self.lines[order_id]
        if not order or not lines or order["status"] == "CANCELLED":
            return "50010"
        balance_due = (
            self.gross[order_id] - order["discount_amount"] - self.paid[order_id]
        )
        if amount is not None and not 0 < amount <= balance_due:
            return "50011"
        if amount is None or request["method"] not in (
            "PIX",
            "CARD",
            "BOLETO",
            "TRANSFER",
        ):
            return "INVALID"
        self.paid[order_id] += amount
        if amount < balance_due:
            return "PARTIAL"
        order["status"] = "PAID"
        return "SETTLED"

    def cancel(self, request: dict) -> str:
        if not self._owns_order(request):
            return "52010"
        order = self.orders[request["order_id"]]
        if order["status"] in ("SHIPPED", "CANCELLED"):
            return "52011"
        order["status"] = "CANCELLED"
        self._move_stock(self.lines[request["order_id"]], +1)
        return "CANCELLED"

    def any_call(self, request: dict) -> str:
        handlers = {
            "CREATE_ORDER": self.create,
            "REGISTER_PAYMENT": self.pay,
            "CANCEL_ORDER": self.cancel,
        }
        return handlers.get(request["operation"], lambda _: "UNKNOWN_OPERATION")(
            request
        )

    def guarded_call(self, request: dict) -> str:
        if request["session_tenant_id"] is None:
            return "NO_SESSION"
        if request["session_tenant_id"] not in self.tenants:
            return "54001"
        if request["session_tenant_id"] != request["tenant_id"]:
            return "BLOCKED"
        if request["operation"] == "REGISTER_PAYMENT" and not self._owns_order(request):
            return "50010"
        return self.any_call(request)

    def _owns_order(self, request: dict) -> bool:
        order = self.orders.get(request["order_id"])
        return order is not None and order["tenant_id"] == request["tenant_id"]

    def _can_supply(self, line: dict, tenant_id: int | None = None) -> bool:
        product = self.products.get(line["product_id"])
        if product is None or tenant_id not in (None, product["tenant_id"]):
            return False
        return line["quantity"] <= product["stock_quantity"]

    def _move_stock(self, lines: list[dict], sign: int) -> None:
        for line in lines:
            if product := self.products.get(line["product_id"]):
                product["stock_quantity"] += sign * line["quantity"]


def _has_malformed_lines(lines: list[dict | None]) -> bool:
    valid_product_ids = {
        line["product_id"] for line in lines if line and (line["quantity"] or 0) > 0
    }
    return len(valid_product_ids - {None}) < len(lines)


def _references_order(ledger_entry: dict) -> bool:
    has_order = (
        "command_id" in ledger_entry
        or (ledger_entry["resource_id"] or "").lstrip("-").isdigit()
    )
    return ledger_entry["operation"] == "CREATE_ORDER" and has_order
