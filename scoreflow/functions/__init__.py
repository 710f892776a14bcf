"""Column expressions shared by the operators: parsers, tokenizers, window bounds, layouts.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code generation
and never leave the JVM.
"""
