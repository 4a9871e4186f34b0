"""End-to-end jobs.  Each job takes ``(spark, folder)`` where ``folder`` holds the input tables."""
