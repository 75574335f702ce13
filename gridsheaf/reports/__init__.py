"""Reports as tables: discovery, flattening, type conversion and SQL queries."""
