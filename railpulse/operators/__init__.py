"""Reusable DataFrame operators: keyed upserts, latest-per-key, interval sweeps, runs and statistics."""
