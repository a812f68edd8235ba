"""Structured Streaming jobs that land the change feed and incrementally update results from the raw logs.

No job uses a watermark. Changes can arrive weeks late and must still be included, so each job updates
its published results instead of finalizing old event-time windows.
"""
