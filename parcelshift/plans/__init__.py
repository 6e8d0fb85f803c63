"""Lazy DataFrame plans that transform shipping source tables into order costs, order facts and the model table."""
