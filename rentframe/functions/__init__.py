"""Column expressions: field parsers, quarter arithmetic and geodesy."""
