"""Rental jobs that combine operators and models with the configuration for the listings data."""
