"""DataFrame operators: keyed scans, de-duplication, count windows, fan-out, sketches."""
