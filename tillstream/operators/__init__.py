"""DataFrame -> DataFrame operators of the point-of-sale jobs."""
