"""Storage layer for reading the shop's tables and publishing job outputs."""
