"""Signed ledger entries and account balances derived from transactions."""
