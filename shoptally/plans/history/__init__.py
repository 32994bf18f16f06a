"""Historical data: the order change feed, its audit trail, and versioned prices."""
