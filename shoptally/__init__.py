"""Order processing, data quality and analytics for a multi-tenant shop, built on PySpark."""

from shoptally.errors import ShopError
from shoptally.session import build_session
from shoptally.sources.shop import Shop

__all__ = ["Shop", "ShopError", "build_session"]
