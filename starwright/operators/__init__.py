"""General-purpose DataFrame operators that work on any table and are independent of the ledger."""
