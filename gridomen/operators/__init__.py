"""DataFrame transformations. They do not read job inputs or write job outputs."""
