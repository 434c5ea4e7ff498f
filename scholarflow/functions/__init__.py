"""Column expressions: publication fields, text tokens and vector math."""
