"""Generate a small random shop dataset with frequent data quality issues and edge cases.

Values are drawn from small pools, so ties, duplicates, nulls and orphaned foreign keys are common.
Keys are skewed: the first ID of each entity appears in about a third of the rows. Names, email
addresses and malformed JSON payloads are synthetic.
"""

import json
from datetime import timedelta
from random import Random

from tests.support.exports import (
    make_cancel_request,
    make_order_request,
    after_export,
    make_payment_request,
)

STATUSES = (
    ["PAID"] * 4
    + ["SHIPPED"] * 3
    + ["PENDING"] * 3
    + ["CANCELLED", "paid", 'SHIPPED" ']
)
METHODS = ["PIX", "CARD", "BOLETO", "TRANSFER"] * 3 + ["pix", ""]
TEXTS = [None, None, "", " gift ", 'say "hi"\n\\', "größe 😀", "😀" * 100, "x" * 501]
EMAIL_LOCAL_PARTS = ["a", "A", " a", "Á"]
PAYLOADS = [
    "",
    "12",
    "null",
    '"text"',
    "[1, 2]",
    ' \n{"orderId":7} ',
    '{"orderId":7} junk',
    '{"orderId":7}{"orderId":8}',
    "{'orderId':7}",
    '{"orderId":7,"tenant',
    '{"orderId":"7","tenantId":1.5,"customerId":9223372036854775808,"reason":5}',
    '{"OrderId":7,"reason":{"orderId":8},"correlationId":"a\\u00e9\\n"}',
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_ids(count: int) -> list[int]:
        return rng.sample([*range(-1, count), *range(2**33, 2**33 + count)], count)

    def maybe_replace(default, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.06 else default

    def sample_skewed_id(known_ids: list[int]) -> int:
        return maybe_replace(
            known_ids[0] if rng.random() < 1 / 3 else choice(known_ids), 77_777
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def sample_historical_time():
        days = choice([-2, 0, 1, 29, 30, 31, 60, 61, 62, 90, 91, 200, 607, 729, 800])
        return after_export(days=-days, seconds=choice([0, 0, -1, 3600, 86_399]))

    def sample_future_time():
        return after_export(
            hours=choice([0, 1, 23, 24, 25, 48, 72]), microseconds=choice([0, 0, -1, 1])
        )

    def sample_quantity() -> int:
        return maybe_replace(choice([1, 1, 2, 3, 5]), 0, -2)

    def sample_amount() -> float:
        return maybe_replace(choice([10, 10, 20, 50]), 0, -10, 0.0001, 33.3333)

    tenant_ids = [1, 2, 3, 4, 5, 2**33]
    customer_ids = sample_ids(40)
    product_ids = sample_ids(24)
    order_ids = sample_ids(150)
    tenant_by_customer = {
        customer_id: sample_skewed_id(tenant_ids[:4]) for customer_id in customer_ids
    } | {customer_ids[0]: 1}
    tenant_by_product = {
        product_id: sample_skewed_id(tenant_ids[:4]) for product_id in product_ids
    } | {product_ids[0]: 1}
    idempotency_keys = [f"key-{index}" for index in range(90)]

    def make_order_fields() -> dict:
        customer_id = sample_skewed_id(customer_ids)
        return {
            "tenant_id": maybe_replace(
                tenant_by_customer.get(customer_id, 1), 2, 2**33
            ),
            "customer_id": customer_id,
            "order_date": sample_historical_time(),
            "status": choice(STATUSES),
            "discount_amount": maybe_replace(choice([0, 0, 10]), -5, 1000, 0.3333),
            "notes": choice(TEXTS),
        }

    def make_outbox_event(index: int) -> dict:
        order_id = maybe_replace(choice(order_ids[:40]), 77_777)
        occurred_at = sample_future_time() - timedelta(days=61)
        payload = {
            "orderId": order_id,
            "tenantId": 1,
            "reason": choice(TEXTS),
            "correlationId": "c",
        }
        return {
            "event_id": f"{choice('aZé')}-{index}",
            "tenant_id": maybe_replace(1, 2, 99),
            "aggregate_type": maybe_replace("Order", "order"),
            "aggregate_id": maybe_replace(
                str(order_id), f"0{order_id}", f" {order_id}", "n/a"
            ),
            "event_type": maybe_replace(
                choice(["OrderCreated", "OrderCancelled"]), "OrderShipped"
            ),
            "payload": choice([json.dumps(payload), choice(PAYLOADS)]),
            "occurred_at": occurred_at,
            "processed_at": choice(
                [None, None, None, occurred_at + timedelta(seconds=sample_amount())]
            ),
            "retry_count": choice([0, 0, 0, 1, 9, 10, 12, -1]),
            "last_error": maybe_replace(None, "timeout", "x" * 1001),
        }

    def make_create_request() -> dict:
        customer_id = sample_skewed_id(customer_ids)
        tenant_id = tenant_by_customer.get(customer_id, 1)
        candidate_ids = [
            product_id
            for product_id in product_ids
            if tenant_by_product[product_id] == tenant_id
        ] or product_ids
        requested_ids = dict.fromkeys(
            sample_skewed_id(candidate_ids) for _ in range(choice([1, 1, 2, 3]))
        )
        request = make_order_request(
            maybe_replace(choice(idempotency_keys), None, "KEY-1"),
            *(
                (
                    maybe_replace(product_id, None, *product_ids[:2]),
                    maybe_replace(sample_quantity(), None),
                )
                for product_id in requested_ids
            ),
            tenant_id=maybe_replace(tenant_id, None, 2),
            customer_id=maybe_replace(customer_id, None),
            request_hash=maybe_replace(choice("aab"), None),
            discount_amount=maybe_replace(choice([None, 0, 5]), -1, 1000),
        )
        return request | {
            "order_lines": maybe_replace(request["order_lines"], None, [], [None])
        }

    existing_orders = {order_id: make_order_fields() for order_id in order_ids}

    def make_command(command_id: int) -> dict:
        order_id = maybe_replace(
            choice([sample_skewed_id(order_ids[:30]), choice(order_ids[:30])]), None
        )
        tenant_id = maybe_replace(
            (
                existing_orders[order_id]["tenant_id"]
                if order_id in existing_orders
                else 1
            ),
            None,
            2,
        )
        payment_request = make_payment_request(
            order_id,
            maybe_replace(sample_amount(), None),
            method=maybe_replace(choice(METHODS), None),
        )
        cancel_request = make_cancel_request(order_id, reason=choice(TEXTS))
        request = {"tenant_id": tenant_id} | choice(
            [make_create_request()] * 6 + [payment_request] * 5 + [cancel_request]
        )
        return request | {
            "command_id": command_id,
            "requested_at": sample_future_time(),
            "operation": maybe_replace(
                request["operation"], "create_order", "SHIP_ORDER"
            ),
            "session_tenant_id": maybe_replace(request["tenant_id"], None, 2, 99),
        }

    def make_ledger_row(tenant_id: int, key: str) -> dict:
        return {
            "tenant_id": tenant_id,
            "idempotency_key": key,
            "operation": choice(["CREATE_ORDER"] * 4 + ["REFUND"]),
            "resource_id": choice([str(choice(order_ids))] * 4 + [None, "n/a", "1.5"]),
            "request_hash": choice("ab"),
            "expires_at": sample_future_time(),
        }

    return {
        "tenant": [
            {
                "tenant_id": tenant_id,
                "tenant_key": f"key-{min(tenant_id, 5)}",
                "plan_code": "FREE" if tenant_id == 3 else "PRO",
                "is_active": tenant_id != 4,
            }
            for tenant_id in tenant_ids
        ],
        "shop_customer": [
            {
                "customer_id": customer_id,
                "tenant_id": tenant_by_customer[customer_id],
                "full_name": maybe_replace(
                    f"Customer {customer_id % 7}", "", "é" * 151
                ),
                "email": maybe_replace(
                    f"{choice(EMAIL_LOCAL_PARTS)}{choice(range(15))}@x.test", None, " "
                ),
                "document_number": maybe_replace(
                    choice([None, str(choice(range(12)))]), "", "9" * 21
                ),
                "is_active": maybe_replace(True, False),
            }
            for customer_id in customer_ids
        ],
        "product": [
            {
                "product_id": product_id,
                "tenant_id": tenant_by_product[product_id],
                "category_id": choice(range(4)),
                "sku": maybe_replace(f"SKU-{product_id}", "SKU-0", "S" * 41),
                "unit_price": sample_amount(),
                "stock_quantity": maybe_replace(choice([2, 7, 14, 40]), 0, -3),
                "reorder_level": maybe_replace(choice([0, 7]), -1),
            }
            for product_id in product_ids
        ],
        "sales_order": [
            {"order_id": order_id} | fields
            for order_id, fields in existing_orders.items()
        ],
        "order_item": [
            {
                "order_item_id": item_id,
                "order_id": sample_skewed_id(order_ids),
                "product_id": sample_skewed_id(product_ids),
                "quantity": sample_quantity(),
                "unit_price": sample_amount(),
            }
            for item_id in sample_ids(450)
        ],
        "payment": [
            {
                "payment_id": payment_id,
                "order_id": sample_skewed_id(order_ids),
                "paid_at": sample_historical_time(),
                "amount": sample_amount(),
                "method": choice(METHODS),
                "external_reference": choice(TEXTS),
            }
            for payment_id in sample_ids(150)
        ],
        "stock_movement": [
            {
                "movement_id": movement_id,
                "product_id": sample_skewed_id(product_ids[:-2]),
                "order_id": choice(
                    [None, sample_skewed_id(order_ids), sample_skewed_id(order_ids)]
                ),
                "movement_type": maybe_replace(choice(["IN", "OUT"]), "out", "ADJUST"),
                "quantity": sample_quantity(),
                "occurred_at": sample_historical_time(),
                "reason": choice(TEXTS),
            }
            for movement_id in sample_ids(400)
        ],
        "idempotency_ledger": add_duplicates(
            [
                make_ledger_row(tenant_id, key)
                for tenant_id in (1, 2, 99)
                for key in idempotency_keys[:12]
            ]
        ),
        "price_change": add_duplicates(
            [
                {
                    "change_id": change_id,
                    "product_id": sample_skewed_id(product_ids[:-3]),
                    "price": maybe_replace(sample_amount(), None),
                    "changed_at": sample_historical_time(),
                }
                for change_id in sample_ids(160)
            ]
        ),
        "outbox_event": add_duplicates(
            [make_outbox_event(index) for index in range(240)]
        ),
        "order_command": add_duplicates(
            [make_command(command_id) for command_id in sample_ids(700)]
        ),
        "order_change": add_duplicates(
            [
                choice(
                    [
                        make_order_fields(),
                        existing_orders.get(order_id, existing_orders[order_ids[0]]),
                    ]
                )
                | {
                    "change_id": change_id,
                    "order_id": order_id,
                    "changed_at": sample_future_time(),
                    "is_deleted": rng.random() < 0.2,
                    "actor": choice([None, "", "clerk"]),
                }
                for change_id, order_id in (
                    (change_id, sample_skewed_id(order_ids))
                    for change_id in sample_ids(240)
                )
            ]
        ),
    }
