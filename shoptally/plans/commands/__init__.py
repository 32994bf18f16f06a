"""Set-based processing of the application's create, payment and cancel commands.

Results match running the commands sequentially in `(requested_at, command_id)` order.
`creation`, `payments` and `cancellation` accept or reject commands, `effects` turns the decisions
into table changes, `processing` publishes them, and `jobs` contains the entry points.
"""
