"""NumPy steps that run inside tasks, on blocks of points whose size the operators bound.

A block's coordinates are called ``axes``: an array with one row per axis and one column per point.
"""
