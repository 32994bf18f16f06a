"""Integration with external systems: outbound events and idempotency keys for inbound requests."""
