"""DataFrame transformations. Column roles are passed as arguments, so they work on any time series panel."""
