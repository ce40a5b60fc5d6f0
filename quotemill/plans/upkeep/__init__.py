"""Maintenance jobs that keep stored tables in sync with corrections from markets."""
