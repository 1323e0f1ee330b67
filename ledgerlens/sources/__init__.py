"""Reading and writing ledger tables: declared-schema scans, atomic writes, layouts, JSON."""
