"""Column expressions: geometry structs and predicates, grid cells, scalars."""
