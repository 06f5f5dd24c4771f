"""Readers and writers: landed order lines, the partner feed, the catalog, tables and exports."""
