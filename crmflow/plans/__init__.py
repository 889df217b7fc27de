"""Jobs over the CRM tables: read, run operators, write snapshots, feeds and logs."""
