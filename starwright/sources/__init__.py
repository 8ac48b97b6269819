"""Table declarations and readers for database extracts, file drops and API payloads."""
