"""Column expressions: decoding, parsing, time handling and texts."""
