"""Inventory change feed jobs: merges, incremental refreshes and historical snapshots."""
