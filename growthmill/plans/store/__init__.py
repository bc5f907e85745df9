"""Music store sales reports, schema migration and row-level inserts, updates and deletes."""
