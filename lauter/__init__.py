"""Spark jobs that load a paginated JSON listing API into bronze, silver and gold tables."""
