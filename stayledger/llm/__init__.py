"""Operators that prepare text for training language models.

Each module holds one operator with its own parameters and outputs; ``queries``
applies them to the ``documents``, ``pages`` and ``benchmark`` tables.
"""
