"""Reports on source readings and the target table. Each takes DataFrames and returns one."""
