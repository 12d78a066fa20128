"""DataFrame -> DataFrame operators of the weather engine."""
