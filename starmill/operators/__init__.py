"""Generic DataFrame operators with no sales-specific logic.

Each handles data skew by distributing the rows of a hot key across many tasks.
"""
