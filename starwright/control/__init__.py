"""ETL control tables: the audit log, the error log and the load registry."""
