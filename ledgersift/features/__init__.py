"""Per-transaction features: time, behaviour, velocity, network, device and compliance."""
