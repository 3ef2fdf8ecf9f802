"""Readers with explicit schemas, and the table sinks the jobs write."""
