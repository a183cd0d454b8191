"""DataFrame -> DataFrame operators. None of them reads paths or collects unbounded data."""
