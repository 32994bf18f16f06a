"""Helpers for building small test exports and independently computing expected job output."""
