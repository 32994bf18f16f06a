"""The shop's allowed values, limits and string constants. Comparisons require an exact match."""

from datetime import timedelta

PENDING = "PENDING"
PAID = "PAID"
SHIPPED = "SHIPPED"
CANCELLED = "CANCELLED"
ORDER_STATUSES = (PENDING, PAID, SHIPPED, CANCELLED)
FINALISED_STATUSES = (PAID, SHIPPED)
UNCANCELLABLE_STATUSES = (SHIPPED, CANCELLED)

# Normal order lifecycle transitions as (from_status, to_status). A new order starts from None.
REGULAR_TRANSITIONS = (
    (None, PENDING),
    (PENDING, PAID),
    (PENDING, CANCELLED),
    (PAID, SHIPPED),
    (PAID, CANCELLED),
)

PAYMENT_METHODS = ("PIX", "CARD", "BOLETO", "TRANSFER")
PLAN_CODES = ("STARTER", "PRO", "ENTERPRISE")

STOCK_IN = "IN"
STOCK_OUT = "OUT"
MOVEMENT_TYPES = (STOCK_IN, STOCK_OUT)

CREATE_ORDER = "CREATE_ORDER"
REGISTER_PAYMENT = "REGISTER_PAYMENT"
CANCEL_ORDER = "CANCEL_ORDER"
OPERATIONS = (CREATE_ORDER, REGISTER_PAYMENT, CANCEL_ORDER)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
WRITE_ACTIONS = (INSERT, UPDATE, DELETE)

ORDER_AGGREGATE = "Order"
ORDER_CREATED = "OrderCreated"
ORDER_CANCELLED = "OrderCancelled"

# An outbox event is no longer retried once it has been claimed this many times.
MAX_CLAIMS = 10

# How long an idempotency key deduplicates retries of its request.
IDEMPOTENCY_KEY_TTL = timedelta(hours=24)

# Strings that consumers of the stock ledger, status history and audit trail depend on.
SALE_REASON = "Venda confirmada"
BASIC_RESERVATION_REASON = "Reserva do pedido"
RESERVATION_REASON = "Order reservation"
CREATION_REASON = "Order created"
CANCELLATION_REASON_PREFIX = "Cancellation: "
AUDITED_ORDER_ENTITY = "sales.sales_order"
