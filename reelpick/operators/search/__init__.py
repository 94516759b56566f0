"""Maximum inner product search over movie vectors.

`index` implements exact search. It partitions the work using `broadcast`, `tiles`, `bands` or `prefixes`, depending on
the catalog, and delegates scoring to `kernel` and `products`. `approximate` uses `cells` to prune most of the
catalog.
"""
