"""Column expressions: decoding, controller arithmetic and text formats."""
