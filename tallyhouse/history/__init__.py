"""History derived from the change logs: row versions, audit trails and point-in-time states."""
