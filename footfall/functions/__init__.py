"""Column expressions: strict JSON, envelopes, event times and prices."""
