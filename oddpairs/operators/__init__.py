"""DataFrame operators: line transforms, parsing, parity aggregates, profiles and statistics."""
