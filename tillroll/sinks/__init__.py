"""Writers: JSON-lines and text exports and the month-partitioned line loader."""
