"""DataFrame operators: each takes and returns DataFrames and adds no actions
beyond the size checks that guard broadcasts."""
