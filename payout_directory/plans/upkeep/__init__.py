"""Maintenance jobs that detect data quality issues left by append-only loads and rewrite tables to fix them."""
