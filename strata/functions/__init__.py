"""Column functions: text cleaning, number parsing, vectors and replies."""
