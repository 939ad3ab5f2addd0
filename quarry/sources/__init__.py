"""Readers: tables, month selection, file listings, CSV content and the ledger."""
