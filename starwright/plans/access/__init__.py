"""Access control audits and scripts for the warehouse database."""
