"""DataFrame operators: flatten and validate, latest row per key, consecutive pairs,
connected components and robust per-group statistics."""
