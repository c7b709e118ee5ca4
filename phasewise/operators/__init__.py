"""Reusable DataFrame operators: filters, attribution, aggregates, order
statistics, distributions, interval algebra and sketches."""
