"""Error codes and exceptions exposed to client applications and operators."""

from enum import IntEnum


class ErrorCode(IntEnum):
    """Codes for rejected requests (500xx, 52xxx to 54xxx) and failed tests (51xxx, 55xxx)."""

    CUSTOMER_NOT_ACTIVE = 50001
    NO_LINES = 50002
    NEGATIVE_DISCOUNT = 50003
    PRODUCT_UNAVAILABLE = 50004
    ORDER_NOT_PAYABLE = 50010
    BAD_PAYMENT_AMOUNT = 50011

    SHARED_EMAIL = 51001
    BAD_STOCK_OR_PRICE = 51002
    OVERPAID_ORDER = 51003
    REPEATED_PRODUCT = 51004
    FINALISED_WITHOUT_PAYMENT = 51005
    STOCK_NOT_RESERVED = 51006

    KEY_REUSED = 52001
    CUSTOMER_NOT_ACTIVE_IN_TENANT = 52002
    NO_LINES_IN_TENANT_ORDER = 52003
    PRODUCT_UNAVAILABLE_IN_TENANT = 52004
    ORDER_NOT_FOUND = 52010
    ORDER_NOT_CANCELLABLE = 52011

    BAD_DATE_RANGE = 53001
    TENANT_NOT_ACTIVE = 54001

    CUSTOMER_OF_OTHER_TENANT = 55001
    REPEATED_REQUEST_KEY = 55002
    BAD_OUTBOX_EVENT = 55003
    REPLAY_GAVE_OTHER_ORDER = 55004
    REPLAY_CHANGED_STOCK = 55005
    STOCK_NOT_RESTORED = 55006
    LIFECYCLE_EVENTS_MISSING = 55007


class ShopError(Exception):
    """Raised when a job rejects its arguments or a test suite reports a failure."""

    def __init__(self, code: ErrorCode, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


class InputError(ValueError):
    """Raised when the input is missing required tables, rows or schema columns."""


class ConcurrentPublishError(RuntimeError):
    """Raised when another job published to the same target first.

    No changes were committed, so the job can be retried.
    """
