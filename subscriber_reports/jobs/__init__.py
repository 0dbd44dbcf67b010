"""Restartable batch jobs that write targets, register versions, clean tables and request answers."""
