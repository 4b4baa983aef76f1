"""Readers and writers for input tables, point-of-sale exports, stored results and run logs."""
