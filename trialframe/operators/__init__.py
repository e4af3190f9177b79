"""Table operators: plain ``DataFrame -> DataFrame`` functions that chain with ``df.transform``."""
