"""Batches, product structure, sales order attribution and labor time."""
