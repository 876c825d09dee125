"""Structured Streaming versions of the loads and the customer summary."""
