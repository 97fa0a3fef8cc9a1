"""Column expressions built from Spark's own functions: text splitting and
tokenizing, markup and HTML reduction, URL hosts, and vector arithmetic.
They stay inside the JVM so whole-stage code generation covers them."""
