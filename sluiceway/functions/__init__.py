"""Expression builders for quoting, type conversion and JSON path access.

These return Spark SQL strings rather than ``Column`` objects. A wide nested schema needs thousands of
expression nodes: Spark parses a string in one JVM call, while the ``Column`` API makes a call per node.
"""
