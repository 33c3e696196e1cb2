"""DataFrame -> DataFrame operators: standardization, keys, reshaping, assembly, profiles."""
