"""Readers for trip, zone and weather data from files, tables and services."""
