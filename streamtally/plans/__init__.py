"""Runnable jobs: each takes ``(spark, folder)`` and returns a DataFrame."""
