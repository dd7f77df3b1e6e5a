"""Readers for the event log, raw event lines, forecasts and saved models."""
