"""Operators that prepare text corpora for training language models.

They filter, scan, deduplicate, search, sample, mix, pack and shard documents. The core library does not depend on them.

Unless documented otherwise, null text is treated as empty, empty input produces empty output, and a
column added by an operator overwrites any input column of the same name. Unrelated input columns are
never read, regardless of their names.
"""
