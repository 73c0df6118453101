"""Readers and writers for logs, registers, stored tables and reports."""
