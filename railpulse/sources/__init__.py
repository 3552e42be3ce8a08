"""Landed feeds: the pull log and the rows each pull landed, and the stage tables built from them."""
