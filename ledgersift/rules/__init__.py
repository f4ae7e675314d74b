"""Rules for known fraud patterns, rule backtesting and grouping of alerts into cases."""
