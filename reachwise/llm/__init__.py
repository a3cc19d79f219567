"""Operators that prepare text for training language models.

They read the ``doc_id`` and ``text`` columns unless documented otherwise. The rest of the library
does not depend on this package.
"""
