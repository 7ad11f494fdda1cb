"""Operators that prepare a text corpus for training language models.

*Documents* are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* each input row produces its own result, even if it is a duplicate or its id is null;
* other columns are ignored, so they cannot cause name collisions;
* empty input produces an empty result with the usual output schema.
"""
