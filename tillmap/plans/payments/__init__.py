"""Jobs that process payment exports and the ledger."""
