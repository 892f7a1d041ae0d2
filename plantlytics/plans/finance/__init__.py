"""Expenses, budgets, exchange rates and ledger checks."""
