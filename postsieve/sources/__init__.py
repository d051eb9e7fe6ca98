"""Readers and writers for mail tables, CSV exports, predictions, audits and saved models."""
