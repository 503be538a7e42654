"""Spark jobs that load, maintain and publish a money-transfer directory of banks, branches and cash payers."""
