"""Batch job entry points. Each takes its sources, dates and targets as arguments and returns its main result.

Jobs never read the system clock or send notifications, and are safe to retry after a failure.
"""
