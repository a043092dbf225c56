"""Readers and writers for tables, file deliveries, JSON reports and month-partitioned tables."""
