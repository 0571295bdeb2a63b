"""Readers for the landed tables: raw day files, message logs, latency logs."""
