"""Fraud monitoring and activity estimates over the current transactions."""
