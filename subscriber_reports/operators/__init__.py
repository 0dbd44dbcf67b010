"""Reusable DataFrame-to-DataFrame building blocks: activity, record dedup, active counts, sessions, ordered sequences, register updates, XML tables, graph algorithms, size-checked joins."""
