"""DataFrame transformations.

None of them modifies a stored table. Most are lazy and only build a query plan. Those that iterate,
detect hot keys or reuse an intermediate result run Spark jobs eagerly.
"""
