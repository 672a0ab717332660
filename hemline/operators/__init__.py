"""DataFrame transformations and fitted models, independent of input and output paths."""
