"""Structured Streaming jobs driven by the pull log.

State lives in ordinary tables in the folder a job is given, and every batch is a keyed,
idempotent update of them, so a job may stop anywhere and a replayed batch is harmless.
"""
