"""Pure DataFrame transformations that do not read files, tables or the system clock."""
