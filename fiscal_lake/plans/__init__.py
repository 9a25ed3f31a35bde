"""Named jobs taking (spark, tables_dir), each with the reference SQL of what it returns."""
