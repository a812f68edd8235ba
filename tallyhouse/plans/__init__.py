"""Warehouse layers, from raw logs to marts, and the batch jobs that build them in order."""
