"""Reporting jobs that query the star schema and publish it to downstream tools."""
