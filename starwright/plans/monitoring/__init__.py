"""Load health monitoring based on the audit and error logs."""
