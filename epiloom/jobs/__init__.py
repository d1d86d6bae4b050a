"""Jobs that write data: loading, reporting, maintenance, backups and key management."""
