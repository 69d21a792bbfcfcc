"""Additional per-trip model features, built without leakage from the test set or future data."""
