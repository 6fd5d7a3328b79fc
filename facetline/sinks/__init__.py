"""Write patterns for raw tables and marts: upsert, replace, delete-insert, snapshots."""
