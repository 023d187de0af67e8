"""Streaming jobs that incrementally update tables as actions, orders and grades arrive."""
