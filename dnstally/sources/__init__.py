"""Readers for the log, the IP range table, the totals store and the commit history."""
