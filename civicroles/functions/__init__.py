"""Row-level Column expressions, independent of any table or job."""
