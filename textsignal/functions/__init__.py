"""Column expressions for text cleaning, tokenisation, hashed count vectors, JSON fields and timestamps."""
