"""Graph analytics on account-device and account-merchant networks."""
