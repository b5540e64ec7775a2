"""Operators that turn a document collection into training data.

Each module holds one operator as a function of a documents DataFrame;
``queries`` applies them to the ``documents`` table of a tables folder.
"""
