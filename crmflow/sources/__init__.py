"""Sources: CRM tables, landed partner files, ZIP archives and buyer XML."""
