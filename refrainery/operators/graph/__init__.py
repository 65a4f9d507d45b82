"""The graph of songs and people, and the iterative algorithms that run on it."""
