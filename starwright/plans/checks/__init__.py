"""Read-only integrity checks and reconciliations that report violations."""
