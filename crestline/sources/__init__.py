"""Readers and writers: raw tables, seeds, the payout export, and table sinks."""
