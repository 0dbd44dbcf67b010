"""Structured Streaming jobs over the usage feed and the register change feed, and their idempotent sink."""
