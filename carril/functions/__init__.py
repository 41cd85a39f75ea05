"""Column-level rules: cleansing, recoding and derivations, all as native Spark expressions."""
