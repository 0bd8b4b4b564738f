"""Readers and writers: input tables, stored outputs, deliveries, ledger files and folders."""
