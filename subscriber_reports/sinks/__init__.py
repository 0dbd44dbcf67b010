"""Report targets and versioned tables."""
