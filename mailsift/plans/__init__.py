"""End-to-end jobs, reports and the catalog of named queries."""
