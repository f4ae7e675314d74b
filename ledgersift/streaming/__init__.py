"""Structured Streaming jobs over the ledger, the payment feed and the scoring requests."""
