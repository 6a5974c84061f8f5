SELECT count(*) AS n FROM ${duplicates}
