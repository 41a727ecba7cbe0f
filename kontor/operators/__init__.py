"""DataFrame -> DataFrame operators over a :class:`kontor.sources.Tables` bundle."""
