"""End-to-end jobs that combine operators and persist tables, reports and models."""
