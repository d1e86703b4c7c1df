"""DataFrame -> DataFrame analytics over driving readings and status records."""
