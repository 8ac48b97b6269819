"""Ingestion of database extracts, file drops and API payloads into the raw and staging layers."""
