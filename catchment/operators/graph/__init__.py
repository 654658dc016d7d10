"""Graph operators. A graph is a table of directed edges (``src``, ``dst``) and a table of vertices (``id``).

Duplicate edges and self-loops are allowed. A vertex may be duplicated in or missing from the vertex table, and 0
is a valid id.
"""
