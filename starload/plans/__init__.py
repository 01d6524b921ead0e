"""The sales star built from the operators.

``staging`` turns extracts into stage rows, ``star`` holds the dimension
specifications, ``warehouse`` the write-once storage and load log, ``loads``
the first load, refreshes, fact loads and the cycle, and ``reports`` and
``audits`` the queries over the loaded star.
"""
