"""Column expressions shared by the jobs: strict parsing, time and text helpers.

Every helper returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""
