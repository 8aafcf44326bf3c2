"""Named jobs over a folder of input tables, and reference SQL stating their results."""
