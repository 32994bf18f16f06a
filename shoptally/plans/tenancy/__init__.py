"""Tenant isolation: read and write access control for sessions."""
