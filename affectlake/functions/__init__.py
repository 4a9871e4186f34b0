"""Column functions: text parsing, label forms and rounding, all native Spark expressions."""
