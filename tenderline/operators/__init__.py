"""DataFrame operators that aggregate the workflow tables into per-purchase evidence."""
