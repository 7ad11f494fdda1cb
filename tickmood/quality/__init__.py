"""Data contracts, model tests and feed audits."""
