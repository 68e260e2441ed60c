"""Data sources and sinks: raw deliveries, day-partitioned tables, merge tables and the SQL catalog."""
