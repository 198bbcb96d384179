"""DataFrame transformations, most of which can be chained with ``DataFrame.transform``."""
