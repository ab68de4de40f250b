"""Sources and sinks: export tables, CSV files, layer tables and file inventories."""
