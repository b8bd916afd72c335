"""Readers for the service's tables and for raw landed docket files."""
