"""DataFrame -> DataFrame operators: flatten, match stations, score, curate, expand."""
