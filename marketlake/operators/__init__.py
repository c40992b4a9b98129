"""Table operations: conform and deduplicate, keyed merges, point-in-time joins, return
arithmetic, series pages, bond yields and data-quality reports."""
