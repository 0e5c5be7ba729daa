"""Airline business logic, implemented as DataFrame transformations."""
