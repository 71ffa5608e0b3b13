"""Operators that prepare a text corpus for training a language model.

Document operators return every input row with result columns added. A result column overwrites
any input column of the same name, and all other columns pass through unchanged.
Nothing else in the library depends on this package.
"""
