"""Generic DataFrame operators: ranking, totals, shares, lookups, deduplication."""
