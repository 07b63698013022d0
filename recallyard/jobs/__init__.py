"""Jobs that read and write `Warehouse` tables. Each is safe to rerun."""
