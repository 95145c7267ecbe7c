"""Column expressions, built as Spark SQL strings for `selectExpr`, `where` and `F.expr`.

Every function takes SQL expressions and returns one. Decoding a response takes about a thousand
expression nodes; a SQL string sends them to the JVM in one call instead of several calls per node.
"""
