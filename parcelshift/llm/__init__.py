"""Text preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package. ``queries`` applies each operator to the tables in a data folder.
"""
