"""Data sources and sinks: table schemas, the warehouse and raw vendor responses."""
