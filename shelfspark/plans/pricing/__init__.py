"""Margin analysis, and cost and price comparisons across stores, families and suppliers."""
