"""Column expressions for JSON attributes, labels, wall-clock time and exact decimals.

All expressions are composed of Spark built-in functions and run inside the JVM.
"""
