"""DataFrame -> DataFrame operators of every stage."""
