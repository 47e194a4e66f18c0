"""The month-partitioned warehouse: tables, daily views, maintenance and repairs."""
