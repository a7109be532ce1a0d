"""Readers for stored tables, raw files, saved API responses and crawled pages."""
