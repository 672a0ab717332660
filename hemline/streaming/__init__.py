"""Jobs that incrementally update a stored table from a stream or from batch deliveries."""
