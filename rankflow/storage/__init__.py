"""Partitioned catalog tables and idempotent write operations."""
