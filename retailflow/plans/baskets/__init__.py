"""Market basket analysis: products bought in the same order or by the same customers."""
