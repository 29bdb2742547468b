"""Warehouse pipelines: entity loads, the star schema, reports and the jobs that write them."""
