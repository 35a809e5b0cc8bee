"""Partition-aware table writers."""
