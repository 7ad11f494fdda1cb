"""I/O for tables, CSV history and broker messages, plus atomic publishing."""
