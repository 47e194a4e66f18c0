"""Order, customer, revenue and data quality reports, implemented as DataFrame transformations."""
