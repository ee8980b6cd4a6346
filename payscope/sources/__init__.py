"""Readers for postings and exports, and writers for tables and reports."""
