"""Performance, drift and data quality monitoring for a scored table, by date window and segment."""
