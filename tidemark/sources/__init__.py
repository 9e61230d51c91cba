"""Table access, the series catalog and saved API answers."""
