"""DataFrame-to-DataFrame transformations. They do not read input tables or manage outputs."""
