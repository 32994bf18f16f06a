SELECT DISTINCT * FROM idempotency_ledger WHERE expires_at > TIMESTAMPTZ '2026-08-31 00:00:00+00'
