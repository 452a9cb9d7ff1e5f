"""Relational building blocks: text, item-CF, ALS, matrices, graphs, ranking, skew."""
