"""Models trained on current transactions for customer engagement and fraud review."""
