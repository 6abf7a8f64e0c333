"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` applies
the operators to the tables of a folder.  The rest of the library does not
import this subpackage.
"""
