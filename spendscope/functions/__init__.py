"""Column expressions that use only Spark built-in functions and run in the JVM.

Results are independent of ANSI mode and of the session time zone and locale.
"""
