"""Table readers, the dump parser, text sinks and shared work folders."""
