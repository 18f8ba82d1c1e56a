"""Text preprocessing for model training: corpus scanning, deduplication, filtering and mixing.

Nothing else in halfstar imports this package.
"""
