"""Operators that prepare text for training language models.

They work on any table of documents; only the columns an operator names are read.  Words are runs
of bytes other than the six ASCII white-space characters, everywhere in this package.
"""
