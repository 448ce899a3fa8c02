"""Jobs that wire sources, operators and stored tables together.

``workflows`` contains the jobs that maintain a raw zone and a lake at given locations. Each subpackage
defines named queries ``(spark, data_dir) -> DataFrame`` over a directory of input tables; these write
only to scratch space. Where a query can be expressed in SQL, the equivalent SQL is kept next to its code.
"""
